-- The positives' share of a quota is rounded to the nearest row; an exact half goes to label 0.
WITH sizes AS (
    SELECT count(*) AS total, count(*) FILTER (isMoneyLaundering = 1) AS positives,
           7 * total // 10 AS train,
           coalesce((2 * train * positives + total - 1) // nullif(2 * total, 0), 0) AS in_train,
           total - train AS rest, positives - in_train AS in_rest,
           rest // 2 AS validation,
           coalesce((2 * validation * in_rest + rest - 1) // nullif(2 * rest, 0), 0)
               AS in_validation
    FROM ($cleaned_rows)
),
artifacts AS (
    SELECT unnest(['cleaned', 'engineered', 'train', 'validation', 'test']) AS artifact,
           unnest(['02', '03', '04', '04', '04']) AS step_code,
           unnest([total, total, train, validation, rest - validation]) AS row_count,
           unnest([positives, positives, in_train, in_validation, in_rest - in_validation])
               AS positives
    FROM sizes
)
SELECT artifact, step_code, row_count, row_count AS distinct_ids, positives FROM artifacts
