SELECT split, count(row_id) AS row_count,
       round(100 * count(row_id) / nullif(sum(count(row_id)) OVER (), 0), 4)
           AS share_of_dataset_percent,
       count(*) FILTER (true_label = 0) AS normal_transactions,
       count(*) FILTER (true_label = 1) AS laundering_transactions,
       round(100 * laundering_transactions / nullif(row_count, 0), 6) AS positive_rate_percent
FROM (SELECT unnest(['train', 'validation', 'test']) AS split)
LEFT JOIN ($split_rows) USING (split)
GROUP BY split
