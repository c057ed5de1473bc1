WITH logs AS (
    SELECT isMoneyLaundering AS label, ln(1 + amount) AS x
    FROM raw_transactions
    WHERE isMoneyLaundering IN (0, 1) AND isfinite(amount) AND amount > -1
),
ranges AS (
    SELECT label, count(*) AS total, if(min(x) = max(x), 0.5, 0) AS padding,
           min(x) - padding AS low, (max(x) + padding - low) / 60 AS width
    FROM logs GROUP BY label
),
bins AS (
    SELECT *, low + (bin_no - 1) * width AS bin_low, low + bin_no * width AS bin_high
    FROM (SELECT *, unnest(range(1, 61))::INT AS bin_no FROM ranges)
)
SELECT bins.label AS isMoneyLaundering, bin_no, bin_low, bin_high, count(x) AS row_count,
       count(x) / any_value(total) / any_value(width) AS density
FROM bins
LEFT JOIN logs ON logs.label = bins.label AND x >= bin_low AND (x < bin_high OR bin_no = 60)
GROUP BY ALL
