SELECT 'nameOrig' AS column_name, count(DISTINCT nameOrig) AS unique_values,
       round(unique_values / nullif(count(*), 0), 6) AS cardinality_ratio
FROM raw_transactions
UNION ALL
SELECT 'nameDest', count(DISTINCT nameDest) AS unique_values,
       round(unique_values / nullif(count(*), 0), 6)
FROM raw_transactions
