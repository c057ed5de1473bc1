SELECT row_id, true_label,
       filled || type_vector || category_vector AS features,
       scaled || type_vector || category_vector AS scaled_features,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY true_label)) AS balanced_weight,
       if(true_label = 1, sum(1 - true_label) OVER () / sum(true_label) OVER (), 1) AS boost_weight
FROM ($preprocessed_rows)
WHERE split = 'train'
