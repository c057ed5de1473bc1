SELECT model_name AS grp, true_label, predicted_probability AS score
FROM validation_scores
WHERE true_label IN (0, 1) AND predicted_probability BETWEEN 0 AND 1
  AND NOT isnan(predicted_probability)
