SELECT coalesce(month, 0)::TINYINT AS month, coalesce(day_of_month, 0)::TINYINT AS day_of_month,
       count(*) AS transactions, count(*) FILTER (risk_score >= 0.99) AS alerts,
       10000 * alerts / transactions AS alerts_per_10k_transactions,
       count(*) FILTER (risk_score >= 0.99 AND true_label = 1) AS true_positives,
       count(*) FILTER (risk_score >= 0.99 AND true_label = 0) AS false_positives,
       count(*) FILTER (risk_score < 0.99 AND true_label = 1) AS false_negatives
FROM scored_transactions
WHERE risk_score BETWEEN 0 AND 1 AND NOT isnan(risk_score)
GROUP BY 1, 2
