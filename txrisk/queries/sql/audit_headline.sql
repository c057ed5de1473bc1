WITH audited AS ($audited_rows),
names AS (SELECT column_name AS name FROM (DESCRIBE raw_transactions) WHERE name <> 'row_id')
SELECT count(*) AS row_count,
       (SELECT count(*) FROM names)::INT AS columns_in_file,
       16 AS columns_loaded_for_audit,
       'metadata' AS columns_excluded,
       (SELECT coalesce(string_agg(name, ', '), 'none') FROM names
        WHERE name NOT IN (SELECT name FROM ($source_columns))) AS unexpected_columns,
       (SELECT sum(missing_count) FROM ($column_profile))::BIGINT AS missing_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM audited)) AS exact_duplicate_rows,
       count(*) FILTER (isMoneyLaundering = 1) AS positives,
       count(*) FILTER (isMoneyLaundering = 0) AS negatives,
       row_count - positives - negatives AS unlabelled_rows
FROM audited
