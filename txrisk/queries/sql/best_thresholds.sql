FROM ($threshold_sweep)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1_score DESC, threshold) = 1
