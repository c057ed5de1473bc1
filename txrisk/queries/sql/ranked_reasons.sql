-- The attributions of the explained rows, summed per source column and ranked by size.
SELECT row_id, feature_group, any_value(base_value) AS base_value, sum(shap_value) AS contribution,
       if(contribution > 0, 'Increases risk', 'Decreases risk') AS direction,
       row_number() OVER (PARTITION BY row_id ORDER BY abs(contribution) DESC, feature_group)::INT
           AS reason_rank
FROM ($tree_attributions)
GROUP BY row_id, feature_group
