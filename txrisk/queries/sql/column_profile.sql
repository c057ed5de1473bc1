WITH cells AS (
    SELECT name, data_type, column_name AS found, cell,
           CASE WHEN data_type <> 'string' THEN try_cast(cell AS DOUBLE) END AS number,
           CASE WHEN isfinite(number) THEN number END AS finite
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ($audited_rows))
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    RIGHT JOIN ($source_columns) ON name = column_name
    WHERE name <> 'metadata'
)
SELECT name AS column_name, data_type,
       count(found) - count(cell) AS missing_count,
       round(100 * missing_count / nullif(count(found), 0), 6) AS missing_percent,
       if(data_type = 'string', count(DISTINCT cell), count(DISTINCT number)) AS unique_values,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value,
       median(finite) AS median_value, stddev_samp(finite) AS std_value
FROM cells
GROUP BY name, data_type
