SELECT row_number() OVER (ORDER BY risk_score DESC, row_id)::INT AS queue_rank,
       row_id, risk_score, risk_band, outcome, type, category, amount,
       oldbalanceOrg, newbalanceOrig, hour
FROM ($risk_bands) JOIN scored_transactions USING (row_id, risk_score)
WHERE risk_band = 'High'
QUALIFY queue_rank <= 300
