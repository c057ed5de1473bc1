WITH scored AS ($counted_validation_scores),
thresholds AS (SELECT DISTINCT grp, 0.5::DOUBLE AS threshold FROM scored)
SELECT grp AS model_name, * EXCLUDE (grp, threshold),
       rank() OVER (ORDER BY round(pr_auc_average_precision, 9) DESC)::INT AS rank_by_pr_auc,
       rank() OVER (ORDER BY round(f1_score, 9) DESC)::INT AS rank_by_f1
FROM ($measures)
