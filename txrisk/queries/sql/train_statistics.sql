WITH train AS (FROM ($numeric_cells) JOIN ($split_rows) USING (row_id) WHERE split = 'train'),
medians AS (
    SELECT name, feature_no, coalesce(median(cell), 0) AS median_value
    FROM ($numeric_features) LEFT JOIN train USING (name, feature_no) GROUP BY ALL
),
filled AS (
    SELECT medians.*, coalesce(cell, median_value) AS x FROM medians LEFT JOIN train USING (name)
)
SELECT name, feature_no, median_value, avg(x) AS mean_value,
       if(min(x) = max(x), 1, stddev_pop(x)) AS std_value
FROM filled
GROUP BY ALL
