SELECT name, level, (row_number() OVER (PARTITION BY name ORDER BY level) - 1)::INT AS code
FROM (
    SELECT DISTINCT name, coalesce(level, 'nan') AS level
    FROM ($category_cells) JOIN ($split_rows) USING (row_id)
    WHERE split = 'train'
)
