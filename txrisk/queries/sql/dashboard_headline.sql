WITH scored AS (SELECT 0 AS grp, true_label, risk_score AS score FROM scored_transactions),
thresholds AS (SELECT 0 AS grp, threshold FROM frozen_models WHERE model_name = 'boosted_v3'),
volume AS (
    SELECT threshold, count(score) AS transactions_scored,
           count(*) FILTER (score > threshold) AS high_alerts,
           100 * high_alerts / nullif(transactions_scored, 0) AS high_alert_percent,
           10000 * high_alerts / nullif(transactions_scored, 0) AS high_alerts_per_10k
    FROM thresholds
    LEFT JOIN (FROM scored WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)) USING (grp)
    GROUP BY threshold
),
headline AS (
    SELECT volume.*, true_positives, false_positives, false_negatives, true_negatives,
           "precision", recall, f1_score, pr_auc_average_precision, roc_auc
    FROM volume JOIN ($measures) USING (threshold)
)
FROM (SELECT COLUMNS(*)::DOUBLE FROM headline)
     UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
