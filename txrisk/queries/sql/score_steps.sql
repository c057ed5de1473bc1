-- Each model's distinct scores with the rows at and above them.
SELECT *,
       sum(positives) OVER falling::BIGINT AS tp, sum(negatives) OVER falling::BIGINT AS fp,
       sum(positives) OVER whole AS all_positives, sum(negatives) OVER whole AS all_negatives,
       row_number() OVER falling > 1
           AND positives IS NOT DISTINCT FROM lead(positives) OVER falling
           AND negatives IS NOT DISTINCT FROM lead(negatives) OVER falling AS redundant
FROM (
    SELECT grp AS model_name, score, count(*) FILTER (true_label = 1) AS positives,
           count(*) FILTER (true_label = 0) AS negatives
    FROM ($counted_validation_scores) GROUP BY ALL
)
WINDOW whole AS (PARTITION BY model_name), falling AS (PARTITION BY model_name ORDER BY score DESC)
