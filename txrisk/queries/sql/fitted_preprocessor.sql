SELECT feature_no, name AS encoded_feature, name AS feature_group,
       median_value, mean_value, std_value
FROM ($train_statistics)
UNION ALL
SELECT (17 + row_number() OVER (ORDER BY name DESC, code))::INT, name || '_' || level, name,
       NULL, NULL, NULL
FROM ($train_levels)
