WITH scored AS (
    SELECT [model_name, split] AS grp, true_label, risk_score AS score
    FROM ($frozen_scores) JOIN ($split_rows) USING (row_id, true_label)
),
thresholds AS (
    SELECT [model_name, unnest(['validation', 'test'])] AS grp, threshold FROM frozen_models
),
results AS (
    SELECT grp[1] AS model_name, grp[2] AS split,
           unnest(['Precision', 'Recall', 'F1-score', 'PR-AUC']) AS metric,
           unnest(["precision", recall, f1_score, pr_auc_average_precision]) AS result
    FROM ($measures)
)
SELECT model_name, metric,
       max(result) FILTER (split = 'validation') AS validation_value,
       max(result) FILTER (split = 'test') AS test_value,
       round(test_value - validation_value, 6) AS difference,
       abs(difference) < 0.05 AS consistent
FROM results
GROUP BY model_name, metric
