-- One row per raw row and numeric feature.
SELECT row_id, name, feature_no, cell
FROM (
    SELECT row_id, COLUMNS(* EXCLUDE (row_id, type, category, isMoneyLaundering))::DOUBLE
    FROM ($raw_features)
) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (row_id))))
JOIN ($numeric_features) USING (name)
