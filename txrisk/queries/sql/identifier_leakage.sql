SELECT column_name, account, count(*) AS transactions,
       count(*) FILTER (isMoneyLaundering = 1) AS laundering_positive,
       laundering_positive / transactions AS positive_rate
FROM raw_transactions UNPIVOT (account FOR column_name IN (nameOrig, nameDest))
WHERE isMoneyLaundering IN (0, 1)
GROUP BY column_name, account
