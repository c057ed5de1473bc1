SELECT (SELECT count(*) FROM raw_transactions) AS rows_in_raw_dataset,
       (SELECT count(*) - count(*) FILTER (isMoneyLaundering IN (0, 1)) FROM raw_transactions)
           AS rows_removed_missing_target,
       (SELECT count(*) FROM ($labelled_inputs)) - count(*) AS duplicate_rows_removed,
       count(*) AS rows_in_cleaned_dataset,
       10 AS columns_in_cleaned_dataset,
       4 AS columns_excluded_for_leakage,
       2 AS columns_excluded_as_identifiers,
       count(*) FILTER (isMoneyLaundering = 0) AS normal_transactions,
       count(*) FILTER (isMoneyLaundering = 1) AS laundering_transactions,
       round(100 * laundering_transactions / nullif(count(*), 0), 6) AS positive_rate_percent
FROM ($cleaned_rows)
