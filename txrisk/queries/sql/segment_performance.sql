WITH scored AS (
    SELECT [name, coalesce(level, 'nan')] AS grp, true_label, risk_score AS score
    FROM scored_transactions UNPIVOT INCLUDE NULLS (level FOR name IN (type, category))
    WHERE true_label IN (0, 1) AND risk_score BETWEEN 0 AND 1 AND NOT isnan(risk_score)
),
thresholds AS (SELECT DISTINCT grp, 0.99::DOUBLE AS threshold FROM scored)
SELECT grp[1] AS column_name, grp[2] AS level_text,
       true_positives + false_positives + false_negatives + true_negatives AS row_count,
       * EXCLUDE (grp, threshold)
FROM ($measures)
