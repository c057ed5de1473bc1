WITH scored AS (FROM ($counted_validation_scores) WHERE grp <> 'Majority_Class_Benchmark'),
thresholds AS (
    SELECT grp, unnest(range(1, 100)) / 100 AS threshold FROM (SELECT DISTINCT grp FROM scored)
)
SELECT grp AS model_name, * EXCLUDE (grp),
       round(10000 * predicted_positive_alerts
             / (predicted_positive_alerts + false_negatives + true_negatives), 2)
           AS alerts_per_10k_transactions
FROM ($measures)
