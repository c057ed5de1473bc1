WITH cells AS (
    SELECT true_label::TINYINT AS true_label, predicted_label, $outcome AS outcome
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS labels (true_label, predicted_label)
)
SELECT true_label, cells.predicted_label, outcome, count(row_id) AS row_count,
       row_number() OVER (ORDER BY count(row_id) DESC, outcome)::INT AS frequency_rank
FROM cells LEFT JOIN ($risk_bands) USING (outcome)
GROUP BY true_label, cells.predicted_label, outcome
