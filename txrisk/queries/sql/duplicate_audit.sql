WITH audited AS ($audited_rows)
SELECT count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM audited))
           AS exact_duplicate_rows_all_loaded_columns,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (step) FROM audited))
           AS duplicate_rows_ignoring_step
FROM audited
