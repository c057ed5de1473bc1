SELECT model_name AS selected_model, imbalance_strategy,
       coalesce(best_params, '{}') AS tuned_hyperparameters,
       optimised_threshold AS selected_threshold, "precision" AS validation_precision,
       recall AS validation_recall, f1_score AS validation_f1,
       pr_auc_average_precision AS validation_pr_auc,
       false_positives AS validation_false_positives,
       false_negatives AS validation_false_negatives, FALSE AS test_set_used
FROM ($candidate_ranking) JOIN candidate_models USING (model_name, imbalance_strategy)
WHERE selected
