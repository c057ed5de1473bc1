SELECT model_name, row_id AS row_index, true_label, (score >= 0.5)::INT AS predicted_label,
       score AS predicted_probability
FROM (
    SELECT *, if(predicted_probability BETWEEN 0 AND 1 AND NOT isnan(predicted_probability),
                 predicted_probability, NULL) AS score
    FROM validation_scores
)
