SELECT isMoneyLaundering AS target_value,
       if(isMoneyLaundering = 1, 'Money laundering (1)', 'Normal (0)') AS label_text,
       count(*) AS row_count,
       round(100 * count(*) / (SELECT count(*) FROM raw_transactions), 6) AS percentage,
       (SELECT round(count(*) FILTER (isMoneyLaundering = 0)
                     / greatest(count(*) FILTER (isMoneyLaundering = 1), 1), 2)
        FROM raw_transactions) AS imbalance_ratio_negative_to_positive
FROM raw_transactions
WHERE isMoneyLaundering IN (0, 1)
GROUP BY isMoneyLaundering
