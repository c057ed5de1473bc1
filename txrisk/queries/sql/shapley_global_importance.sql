WITH explained AS (
    SELECT 'boosted_v3' AS model_name, row_id FROM ($split_rows) WHERE split = 'test'
),
means AS (
    SELECT encoded_feature, feature_group, avg(abs(shap_value)) AS mean_abs_shap,
           avg(shap_value) AS mean_shap,
           sum(avg(abs(shap_value))) OVER (PARTITION BY feature_group) AS group_mean_abs_shap
    FROM ($tree_attributions)
    GROUP BY encoded_feature, feature_group
)
SELECT *,
       round(100 * group_mean_abs_shap / nullif(sum(mean_abs_shap) OVER (), 0), 4)
           AS contribution_percent,
       dense_rank() OVER (ORDER BY round(group_mean_abs_shap, 9) DESC, feature_group)::INT
           AS group_rank
FROM means
