-- The cases stand in for the raw table, so that the feature statements apply to them.
WITH raw_transactions AS (
    SELECT *, true_label AS isMoneyLaundering FROM scored_transactions
    WHERE row_id IN (SELECT row_id FROM ($review_pool))
),
attributes AS (
    SELECT row_id, name AS attribute, cell AS number_value, NULL AS text_value FROM ($numeric_cells)
    UNION ALL
    SELECT row_id, name, NULL, level FROM ($category_cells)
)
SELECT attributes.*, risk_score, case_band, predicted_label = 1 AS above_threshold, outcome
FROM attributes JOIN ($risk_bands) USING (row_id)
