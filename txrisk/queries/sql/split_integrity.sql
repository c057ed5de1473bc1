WITH members AS (
    SELECT DISTINCT row_id, split FROM split_members WHERE split IN ('train', 'validation', 'test')
),
shared AS (
    SELECT one.split || '+' || other.split AS pair
    FROM members AS one JOIN members AS other USING (row_id)
),
labelled AS (
    SELECT row_id, isMoneyLaundering AS label FROM raw_transactions WHERE label IN (0, 1)
),
rates AS (
    SELECT round(100 * avg(label), 6) AS rate, max(label) AS has_positive
    FROM members JOIN labelled USING (row_id) GROUP BY split
),
sizes AS (
    SELECT (SELECT count(*) FROM members) AS total_rows_recombined,
           (SELECT count(*) FROM raw_transactions) AS total_rows_original
)
SELECT *, total_rows_recombined = total_rows_original AS row_count_matches,
       (SELECT count(*) FROM shared WHERE pair = 'train+validation') AS train_val_overlap,
       (SELECT count(*) FROM shared WHERE pair = 'train+test') AS train_test_overlap,
       (SELECT count(*) FROM shared WHERE pair = 'validation+test') AS val_test_overlap,
       (SELECT count(DISTINCT row_id) FROM members) = total_rows_recombined
           AS no_overlap_confirmed,
       (SELECT count(*) FROM rates WHERE has_positive = 1) = 3 AS all_splits_contain_positives,
       (SELECT round(max(abs(rate - (SELECT 100 * avg(label) FROM labelled))), 6) FROM rates)
           AS stratification_max_positive_rate_deviation_pp
FROM sizes
