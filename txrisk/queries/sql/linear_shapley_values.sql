WITH cells AS (
    SELECT model_name, row_id, unnest(features) AS x,
           generate_subscripts(features, 1) - 1 AS feature_no
    FROM ($frozen_inputs) JOIN ($split_rows) USING (row_id)
    WHERE model_name = 'linear_v1' AND split = 'test'
),
centred AS (SELECT *, avg(x) OVER (PARTITION BY feature_no) AS mean FROM cells)
SELECT row_id, encoded_feature, feature_group, coefficient * (x - mean) AS shap_value,
       intercept + sum(coefficient * mean) OVER (PARTITION BY row_id) AS base_value
FROM centred JOIN model_features USING (model_name, feature_no)
JOIN frozen_models USING (model_name)
