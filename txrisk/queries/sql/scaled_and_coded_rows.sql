SELECT row_id, split, $numbers_as_columns, type_code, category_code
FROM (SELECT *, scaled AS numbers FROM ($preprocessed_rows))
