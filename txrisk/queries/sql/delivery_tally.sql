SELECT file_id, count(*) FILTER (status = 'loaded') AS loaded_lines,
       count(*) FILTER (status = 'bad_line') AS bad_lines,
       count(*) FILTER (status = 'bad_file') AS bad_file_lines,
       count(*) FILTER (isMoneyLaundering = 1) AS positives
FROM (SELECT DISTINCT file_id FROM delivery_lines) LEFT JOIN ($ingested_lines) USING (file_id)
GROUP BY file_id
