WITH explained AS (
    SELECT unnest((SELECT list(model_name) FROM frozen_models WHERE model_kind <> 'linear'))
               AS model_name,
           row_id
    FROM ($split_rows) WHERE split = 'test'
)
SELECT * EXCLUDE (feature_group) FROM ($tree_attributions)
