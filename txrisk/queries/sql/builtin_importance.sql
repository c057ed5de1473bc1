WITH splits AS (
    SELECT *, gain / sum(gain) OVER (PARTITION BY model_name, tree_no)
                   / count(DISTINCT tree_no) OVER (PARTITION BY model_name) AS share
    FROM tree_nodes WHERE feature_no >= 0
),
usage AS (
    SELECT model_name, feature_no, sum(share) AS forest_share,
           avg(gain) / sum(avg(gain)) OVER (PARTITION BY model_name) AS boosted_share
    FROM splits GROUP BY model_name, feature_no
),
features AS (
    SELECT model_name, encoded_feature, feature_group,
           coalesce(CASE model_kind WHEN 'linear' THEN abs(coefficient)
                         WHEN 'forest' THEN forest_share ELSE boosted_share END, 0) AS importance,
           if(model_kind = 'linear', 'Absolute logistic coefficient', 'Gini / gain importance')
               AS importance_type
    FROM model_features JOIN frozen_models USING (model_name)
    LEFT JOIN usage USING (model_name, feature_no)
)
SELECT *, sum(importance) OVER grouped AS group_importance,
       round(100 * sum(importance) OVER grouped
             / nullif(sum(importance) OVER (PARTITION BY model_name), 0), 4) AS group_percent
FROM features
WINDOW grouped AS (PARTITION BY model_name, feature_group)
