WITH RECURSIVE inputs AS MATERIALIZED (
    SELECT model_name, row_id, unnest(features) AS x,
           generate_subscripts(features, 1) - 1 AS feature_no
    FROM ($frozen_inputs)
),
visits AS (
    SELECT model_name, row_id, tree_no, node_no
    FROM (SELECT DISTINCT model_name, row_id FROM inputs) JOIN tree_nodes USING (model_name)
    WHERE node_no = 0
    UNION ALL
    SELECT model_name, row_id, tree_no, if(x < split_value, left_no, right_no)
    FROM visits JOIN tree_nodes USING (model_name, tree_no, node_no)
    JOIN inputs USING (model_name, row_id, feature_no)
),
sums AS (
    SELECT model_name, row_id, sum(leaf_value ORDER BY tree_no) AS total, count(*) AS terms
    FROM visits JOIN tree_nodes USING (model_name, tree_no, node_no)
    WHERE feature_no < 0 GROUP BY ALL
    UNION ALL
    SELECT model_name, row_id, sum(coefficient * x ORDER BY feature_no), count(*)
    FROM inputs JOIN model_features USING (model_name, feature_no)
    JOIN frozen_models USING (model_name)
    WHERE model_kind = 'linear' GROUP BY ALL
)
SELECT model_name, row_id,
       if(isMoneyLaundering IN (0, 1), isMoneyLaundering, NULL) AS true_label,
       if(model_kind = 'forest', total / terms, 1 / (1 + exp(-(intercept + total)))) AS risk_score,
       (risk_score >= threshold)::INT AS predicted_label,
       $outcome AS outcome
FROM sums JOIN frozen_models USING (model_name) JOIN raw_transactions USING (row_id)
