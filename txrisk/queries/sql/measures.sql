-- All measures per row of `thresholds(grp, threshold)` over `scored(grp, true_label, score)`.
-- The including statement defines both.
WITH counted AS (
    SELECT *,
           avg(true_label) OVER (PARTITION BY grp ORDER BY score DESC) AS precision_here,
           (sum(1 - true_label) OVER (PARTITION BY grp ORDER BY score)
            - sum(1 - true_label) OVER (PARTITION BY grp, score) / 2)
           / nullif(sum(1 - true_label) OVER (PARTITION BY grp), 0) AS negatives_beaten
    FROM scored
    WHERE true_label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
),
counts AS (
    SELECT grp, threshold, count(score) AS n,
           count(*) FILTER (true_label = 1 AND score >= threshold) AS tp,
           count(*) FILTER (true_label = 0 AND score >= threshold) AS fp,
           count(*) FILTER (true_label = 1 AND score < threshold) AS fn,
           count(*) FILTER (true_label = 0 AND score < threshold) AS tn,
           coalesce(avg(precision_here) FILTER (true_label = 1), 0) AS average_precision,
           avg(negatives_beaten) FILTER (true_label = 1) AS roc_auc
    FROM thresholds LEFT JOIN counted USING (grp)
    GROUP BY grp, threshold
)
SELECT grp, threshold,
       coalesce((tp + tn) / nullif(n, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
       average_precision AS pr_auc_average_precision, roc_auc,
       tp AS true_positives, fp AS false_positives, fn AS false_negatives, tn AS true_negatives,
       tp + fn AS positives_in_split, tp + fp AS predicted_positive_alerts,
       coalesce(round(100 * (tp + fp) / nullif(n, 0), 6), 0) AS alert_rate_percent
FROM counts
