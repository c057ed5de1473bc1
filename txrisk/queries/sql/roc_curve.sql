WITH steps AS ($score_steps),
points AS (
    SELECT model_name, tp, fp, score, all_positives, all_negatives FROM steps WHERE NOT redundant
    UNION ALL
    SELECT DISTINCT model_name, 0, 0, NULL, all_positives, all_negatives FROM steps
)
SELECT model_name, tp AS true_positives, fp AS false_positives, score AS threshold,
       tp / nullif(all_positives, 0) AS true_positive_rate,
       fp / nullif(all_negatives, 0) AS false_positive_rate
FROM points
