SELECT model_name, positives_in_split + false_positives + true_negatives AS row_count,
       positives_in_split AS positives, pr_auc_average_precision, roc_auc
FROM ($model_leaderboard)
