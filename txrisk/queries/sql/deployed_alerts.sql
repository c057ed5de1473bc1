SELECT row_id, model_name, risk_score, type, category, if(isfinite(amount), amount, NULL) AS amount
FROM ($frozen_scores) JOIN raw_transactions USING (row_id)
WHERE model_name = 'boosted_v3' AND predicted_label = 1
