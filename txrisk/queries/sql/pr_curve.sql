WITH steps AS (
    SELECT *, all_positives / (all_positives + all_negatives) AS no_skill FROM ($score_steps)
)
SELECT model_name, tp + fp AS alerts, score AS threshold, tp AS true_positives,
       tp / (tp + fp) AS "precision", coalesce(tp / nullif(all_positives, 0), 0) AS recall, no_skill
FROM steps
UNION ALL
SELECT DISTINCT model_name, 0, NULL, 0, 1, 0, no_skill FROM steps
