SELECT row_id,
       if(fresh.row_id IS NULL, old.true_label, fresh.true_label) AS true_label,
       coalesce(fresh.risk_score, if(isnan(old.risk_score), NULL, old.risk_score)) AS risk_score,
       fresh.model_name AS scored_by,
       CASE WHEN fresh.row_id IS NULL THEN 'kept'
            WHEN old.row_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM scored_transactions AS old FULL JOIN ($test_scores) AS fresh USING (row_id)
