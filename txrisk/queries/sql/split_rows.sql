-- The labelled rows that the hold-out list puts under exactly one of the three splits.
SELECT row_id, isMoneyLaundering AS true_label, split
FROM raw_transactions
JOIN (
    SELECT row_id, any_value(split) AS split FROM split_members
    GROUP BY row_id HAVING count(DISTINCT split_members.split) = 1
) USING (row_id)
WHERE isMoneyLaundering IN (0, 1) AND split IN ('train', 'validation', 'test')
