WITH explained AS (
    SELECT *, row_number() OVER (PARTITION BY outcome ORDER BY risk_score DESC, row_id)::INT
                  AS case_rank
    FROM ($test_scores) WHERE outcome <> 'True negative' QUALIFY case_rank <= 5
),
observed AS (
    SELECT row_id, name AS feature_group, cell, NULL AS level FROM ($numeric_cells)
    UNION ALL
    SELECT row_id, name, NULL, level FROM ($category_cells)
)
SELECT outcome AS case_type, case_rank, row_id, round(risk_score, 6) AS risk_score,
       round(base_value, 6) AS base_value, reason_rank, feature_group,
       round(contribution, 6) AS shap_contribution, direction,
       cell AS observed_number, level AS observed_text
FROM explained JOIN ($ranked_reasons) USING (row_id) JOIN observed USING (row_id, feature_group)
WHERE reason_rank <= 5
