-- An expression that names the outcome of `true_label` and `predicted_label`.
CASE WHEN true_label = 1 AND predicted_label = 1 THEN 'True positive'
     WHEN true_label = 0 AND predicted_label = 1 THEN 'False positive'
     WHEN true_label = 1 AND predicted_label = 0 THEN 'False negative'
     WHEN true_label = 0 AND predicted_label = 0 THEN 'True negative' END
