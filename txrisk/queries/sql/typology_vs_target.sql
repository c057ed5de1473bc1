SELECT laundering_typology,
       count(*) FILTER (isMoneyLaundering IN (0, 1)) AS transactions,
       count(*) FILTER (isMoneyLaundering = 1) AS laundering_positive,
       laundering_positive / nullif(transactions, 0) AS positive_rate
FROM raw_transactions
WHERE laundering_typology IS NOT NULL
GROUP BY laundering_typology
