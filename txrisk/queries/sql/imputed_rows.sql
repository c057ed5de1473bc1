SELECT row_id, split, $numbers_as_columns, imputed_count
FROM (SELECT *, filled AS numbers FROM ($preprocessed_rows))
