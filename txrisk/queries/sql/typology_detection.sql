SELECT coalesce(raw_transactions.laundering_typology, 'unknown') AS laundering_typology,
       count(*) AS cases, count(*) FILTER (risk_score >= 0.99) AS caught, cases - caught AS missed,
       caught / cases AS recall, avg(risk_score) AS mean_risk_score
FROM scored_transactions LEFT JOIN raw_transactions USING (row_id)
WHERE true_label = 1 AND risk_score BETWEEN 0 AND 1 AND NOT isnan(risk_score)
GROUP BY 1
