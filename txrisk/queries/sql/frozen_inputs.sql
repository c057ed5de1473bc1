-- Each raw row as each frozen model sees it.
SELECT model_name, row_id, list(x ORDER BY feature_no) AS features
FROM (
    SELECT model_name, row_id, model_features.feature_no,
           (coalesce(cell, fill_value) - center) / spread AS x
    FROM ($numeric_cells) JOIN model_features ON feature_group = name
    UNION ALL
    SELECT model_name, row_id, feature_no, if(level = level_text, 1, 0)
    FROM ($category_cells) JOIN model_features ON feature_group = name
)
GROUP BY model_name, row_id
