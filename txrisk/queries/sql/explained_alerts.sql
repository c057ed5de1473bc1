WITH explained AS (FROM ($deployed_alerts)),
reasons AS (
    SELECT *, sum(if(reason_rank > 5, contribution, 0)) OVER (PARTITION BY row_id) AS rest
    FROM ($ranked_reasons)
)
SELECT row_id, feature_group, risk_score, contribution AS shap_contribution, direction,
       row_number() OVER (PARTITION BY row_id ORDER BY contribution, feature_group)::INT
           AS display_order,
       base_value, rest AS other_contribution
FROM reasons JOIN explained USING (row_id)
WHERE reason_rank <= 5
