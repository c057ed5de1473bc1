SELECT row_id, risk_score, (risk_score >= 0.99)::INT AS predicted_label, $outcome AS outcome,
       CASE WHEN risk_score > 0.99 THEN 'High' WHEN risk_score > 0.495 THEN 'Medium'
            WHEN risk_score >= 0 THEN 'Low' END AS risk_band,
       CASE WHEN risk_score >= 0.99 THEN 'High' WHEN risk_score >= 0.495 THEN 'Medium'
            WHEN risk_score >= 0 THEN 'Low' END AS case_band
FROM (
    SELECT row_id, true_label,
           if(risk_score BETWEEN 0 AND 1 AND NOT isnan(risk_score), risk_score, NULL) AS risk_score
    FROM scored_transactions
)
