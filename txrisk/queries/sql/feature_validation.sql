WITH engineered AS ($engineered_rows),
cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (type, category))::DOUBLE FROM engineered)
         UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT name AS engineered_feature, count(row_id) AS row_count,
       count(row_id) - count(cell) AS missing_count,
       round(100 * missing_count / nullif(row_count, 0), 6) AS missing_percentage,
       count(*) FILTER (isinf(cell)) AS infinite_count
FROM ($numeric_features) LEFT JOIN cells USING (name)
WHERE feature_no >= 7
GROUP BY name
