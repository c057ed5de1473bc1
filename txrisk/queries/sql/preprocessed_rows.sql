-- Each row of a split in every form that the train statistics give it.
WITH numbers AS (
    SELECT row_id, list(coalesce(cell, median_value) ORDER BY feature_no) AS filled,
           list((coalesce(cell, median_value) - mean_value) / std_value ORDER BY feature_no)
               AS scaled,
           (count(*) - count(cell))::INT AS imputed_count
    FROM ($numeric_cells) JOIN ($train_statistics) USING (name, feature_no)
    GROUP BY row_id
),
matches AS (
    SELECT row_id, name, code, (coalesce(cells.level, 'nan') = known.level)::INT AS hit
    FROM ($category_cells) AS cells JOIN ($train_levels) AS known USING (name)
),
categories AS (
    SELECT row_id,
           list(hit::DOUBLE ORDER BY code) FILTER (name = 'type') AS type_vector,
           list(hit::DOUBLE ORDER BY code) FILTER (name = 'category') AS category_vector,
           max(hit * code) FILTER (name = 'type') AS type_code,
           max(hit * code) FILTER (name = 'category') AS category_code
    FROM matches GROUP BY row_id
)
FROM ($split_rows) JOIN numbers USING (row_id) JOIN categories USING (row_id)
