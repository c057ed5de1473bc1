WITH explained AS (
    SELECT row_id, model_name, risk_score FROM ($frozen_scores)
    WHERE model_name = 'boosted_v3' ORDER BY risk_score DESC, row_id LIMIT 1
),
reasons AS (
    SELECT *, sum(if(reason_rank > 5, contribution, 0)) OVER (PARTITION BY row_id) AS rest
    FROM ($ranked_reasons)
),
observed AS (
    FROM (
        SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR
        FROM ($raw_features) WHERE row_id IN (SELECT row_id FROM explained)
    )
    UNPIVOT INCLUDE NULLS (cell FOR feature_group IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT row_id, feature_group, risk_score, contribution AS shap_contribution, direction,
       row_number() OVER (ORDER BY contribution, feature_group)::INT AS display_order,
       base_value, rest AS other_contribution,
       if(feature_group IN ('type', 'category'), NULL, cell)::DOUBLE AS observed_number,
       if(feature_group IN ('type', 'category'), cell, NULL) AS observed_text, FALSE AS is_example
FROM reasons JOIN explained USING (row_id) JOIN observed USING (row_id, feature_group)
WHERE reason_rank <= 5
