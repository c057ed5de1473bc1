SELECT count(*) - count(fraud_probability) AS missing_count,
       round(100 * missing_count / nullif(count(*), 0), 4) AS missing_percent,
       avg(fraud_probability) FILTER (isfinite(fraud_probability) AND isMoneyLaundering = 0)
           AS mean_when_target_0,
       avg(fraud_probability) FILTER (isfinite(fraud_probability) AND isMoneyLaundering = 1)
           AS mean_when_target_1
FROM ($audited_rows)
