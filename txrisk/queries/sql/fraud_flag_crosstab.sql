SELECT isFraud,
       count(*) FILTER (isMoneyLaundering = 0) AS target_0,
       count(*) FILTER (isMoneyLaundering = 1) AS target_1
FROM raw_transactions
WHERE isFraud IS NOT NULL AND isMoneyLaundering IN (0, 1)
GROUP BY isFraud
