SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM ($labelled_inputs) GROUP BY ALL
