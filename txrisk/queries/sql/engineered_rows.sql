SELECT * FROM ($raw_features) WHERE row_id IN (SELECT row_id FROM ($cleaned_rows))
