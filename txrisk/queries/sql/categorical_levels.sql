WITH levels AS (
    SELECT column_name, level_text, count(*) AS row_count,
           round(100 * count(*) / (SELECT count(*) FROM raw_transactions), 4) AS percent_of_rows,
           round(avg(isMoneyLaundering) FILTER (isMoneyLaundering IN (0, 1)), 6)
               AS laundering_positive_rate
    FROM raw_transactions UNPIVOT (level_text FOR column_name IN (type, category))
    GROUP BY column_name, level_text
)
SELECT *,
       row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, level_text)::INT
           AS frequency_rank,
       row_number() OVER (
           PARTITION BY column_name ORDER BY laundering_positive_rate NULLS LAST, level_text
       )::INT AS rate_rank
FROM levels
