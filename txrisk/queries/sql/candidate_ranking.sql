WITH ranked AS (
    SELECT *,
           rank() OVER (ORDER BY round(pr_auc_average_precision, 9) DESC)::INT AS rank_pr_auc,
           rank() OVER (ORDER BY round(f1_score, 9) DESC)::INT AS rank_f1,
           rank() OVER (ORDER BY predicted_positive_alerts)::INT AS rank_alerts
    FROM ($best_thresholds) JOIN candidate_models USING (model_name)
)
SELECT model_name, imbalance_strategy, threshold AS optimised_threshold, "precision", recall,
       f1_score, pr_auc_average_precision, roc_auc, true_positives, false_positives,
       false_negatives, predicted_positive_alerts, rank_pr_auc, rank_f1, rank_alerts,
       row_number() OVER (ORDER BY rank_pr_auc, rank_f1, rank_alerts, candidate_order) = 1
           AS selected
FROM ranked
