SELECT isMoneyLaundering, count(*) AS amount_count, avg(amount) AS mean_amount,
       stddev_samp(amount) AS std_amount, min(amount) AS min_amount,
       quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.75) AS p75, quantile_cont(amount, 0.95) AS p95,
       quantile_cont(amount, 0.99) AS p99, max(amount) AS max_amount
FROM raw_transactions
WHERE isMoneyLaundering IN (0, 1) AND isfinite(amount)
GROUP BY isMoneyLaundering
