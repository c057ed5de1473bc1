WITH counts AS (
    SELECT label,
           sum(row_count) FILTER (true_label = label AND predicted_label = label) AS hits,
           sum(row_count) FILTER (predicted_label = label) AS predicted,
           sum(row_count) FILTER (true_label = label)::DOUBLE AS support
    FROM (SELECT *, unnest([0, 1]) AS label FROM ($confusion_matrix))
    GROUP BY label
),
classes AS (
    SELECT *, coalesce(hits / nullif(predicted, 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           coalesce(support / nullif(sum(support) OVER (), 0), 0) AS weight
    FROM counts
)
SELECT if(label = 1, 'Laundering (1)', 'Normal (0)') AS class_name,
       p AS "precision", r AS recall, f AS f1_score, support
FROM classes
UNION ALL
SELECT 'accuracy', a, a, a, a
FROM (SELECT coalesce(sum(hits) / nullif(sum(support), 0), 0) AS a FROM classes)
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support) FROM classes
UNION ALL
SELECT 'weighted avg', sum(p * weight), sum(r * weight), sum(f * weight), sum(support) FROM classes
