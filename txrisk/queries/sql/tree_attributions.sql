-- Shapley values of `explained(model_name, row_id)`, which the including statement defines.
-- They follow the definition: for each leaf, every coalition of the features on its path is
-- weighed. Coalitions and the set of features whose tests a row passes are bit masks.
WITH RECURSIVE paths AS (
    SELECT model_name, tree_no, node_no,
           []::STRUCT(feature_no BIGINT, low DOUBLE, high DOUBLE, share DOUBLE)[] AS tests
    FROM tree_nodes WHERE node_no = 0
    UNION ALL
    SELECT child.model_name, child.tree_no, child.node_no,
           list_append(tests, {
               feature_no: parent.feature_no,
               low: if(child.node_no = parent.right_no, parent.split_value, '-inf'::DOUBLE),
               high: if(child.node_no = parent.left_no, parent.split_value, 'inf'::DOUBLE),
               share: child.cover / parent.cover
           })
    FROM paths JOIN tree_nodes AS parent USING (model_name, tree_no, node_no)
    JOIN tree_nodes AS child
      ON child.model_name = parent.model_name AND child.tree_no = parent.tree_no
     AND child.node_no IN (parent.left_no, parent.right_no)
),
leaves AS (
    SELECT model_name, row_number() OVER (ORDER BY model_name, tree_no, node_no) AS leaf, tests,
           leaf_value / if(model_kind = 'forest',
                           count(DISTINCT tree_no) OVER (PARTITION BY model_name), 1) AS worth
    FROM paths JOIN tree_nodes USING (model_name, tree_no, node_no)
    JOIN frozen_models USING (model_name)
    WHERE feature_no < 0
),
bases AS (
    SELECT model_name,
           any_value(intercept) + sum(worth * coalesce(list_product([t.share FOR t IN tests]), 1))
               AS base_value
    FROM leaves JOIN frozen_models USING (model_name) GROUP BY model_name
),
players AS (
    SELECT model_name, leaf, feature_no, max(low) AS low, min(high) AS high,
           product(share) AS share, any_value(worth) AS worth,
           1 << (row_number() OVER (PARTITION BY leaf ORDER BY feature_no) - 1) AS flag,
           count(*) OVER (PARTITION BY leaf)::INT AS size
    FROM (SELECT model_name, leaf, worth, unnest(tests, recursive := TRUE) FROM leaves)
    GROUP BY model_name, leaf, feature_no
),
coalitions AS (
    SELECT leaf, coalition, any_value(worth) * product(if(coalition & flag = 0, share, 1)) AS payoff
    FROM (SELECT *, unnest(range(1 << size)) AS coalition FROM players)
    GROUP BY leaf, coalition
),
routes AS (
    SELECT row_id, leaf, bit_or(if(x >= low AND x < high, flag, 0)) AS passed
    FROM (
        SELECT model_name, row_id, unnest(features) AS x,
               generate_subscripts(features, 1) - 1 AS feature_no
        FROM ($frozen_inputs) JOIN explained USING (model_name, row_id)
    ) JOIN players USING (model_name, feature_no)
    GROUP BY row_id, leaf
),
marginals AS (
    SELECT model_name, leaf, passed, feature_no,
           sum(factorial(bit_count(coalition)) * factorial(size - bit_count(coalition) - 1)
               / factorial(size) * payoff * ((passed & flag <> 0)::INT / share - 1)) AS marginal
    FROM (SELECT DISTINCT leaf, passed FROM routes)
    JOIN coalitions USING (leaf) JOIN players USING (leaf)
    WHERE coalition & passed = coalition AND coalition & flag = 0
    GROUP BY ALL
),
sums AS (
    SELECT model_name, row_id, feature_no, sum(marginal) AS total
    FROM routes JOIN marginals USING (leaf, passed) GROUP BY ALL
)
SELECT model_name, row_id, encoded_feature, feature_group, coalesce(total, 0) AS shap_value,
       base_value
FROM explained JOIN model_features USING (model_name) JOIN bases USING (model_name)
LEFT JOIN sums USING (model_name, row_id, feature_no)
