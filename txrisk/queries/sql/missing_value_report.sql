SELECT column_name, missing_count,
       if(column_name IN ('type', 'category'), 'one_hot', 'median_imputation') AS handling
FROM (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (row_id, isMoneyLaundering))) FROM ($labelled_inputs)
) UNPIVOT (missing_count FOR column_name IN (COLUMNS(*)))
