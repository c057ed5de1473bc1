SELECT row_id, split, type_vector, category_vector FROM ($preprocessed_rows)
