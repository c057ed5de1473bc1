WITH scored AS (SELECT model_name AS grp, true_label, risk_score AS score FROM ($test_scores)),
thresholds AS (
    SELECT model_name AS grp, threshold FROM frozen_models WHERE grp IN (SELECT grp FROM scored)
)
SELECT model_name, 'test' AS split, results.* EXCLUDE (grp),
       imbalance_strategy, tuned_hyperparameters
FROM ($measures) AS results JOIN frozen_models ON model_name = grp
