SELECT count(*) AS transactions,
       count(*) FILTER (true_label = 1) AS actual_laundering_cases,
       count(*) FILTER (risk_score >= 0.99) AS alerts_raised,
       round(100 * alerts_raised / greatest(transactions, 1), 4) AS alert_rate_percent,
       round(10000 * alerts_raised / greatest(transactions, 1), 2) AS alerts_per_10k_transactions,
       count(*) FILTER (risk_score >= 0.99 AND true_label = 1) AS true_positives_confirmed,
       alerts_raised - true_positives_confirmed AS false_positives_to_review,
       actual_laundering_cases - true_positives_confirmed AS missed_cases_false_negatives,
       round(true_positives_confirmed / greatest(alerts_raised, 1), 6) AS precision_of_alert_queue
FROM scored_transactions
WHERE true_label IN (0, 1) AND risk_score BETWEEN 0 AND 1 AND NOT isnan(risk_score)
