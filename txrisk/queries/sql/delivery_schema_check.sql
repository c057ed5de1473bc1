WITH files AS (
    SELECT file_id, bool_or(line_no = 0) AS has_header,
           coalesce(any_value(coalesce(fields, split(line_text, ','))) FILTER (line_no = 0), [])
               AS names,
           (SELECT list(name ORDER BY place) FROM ($source_columns)) AS expected,
           count(*) FILTER (line_no <> 0 AND line_text <> '') AS data_lines
    FROM ($delivery_fields) GROUP BY file_id
),
compared AS (
    SELECT *, [name FOR name IN expected IF NOT list_contains(names, name)] AS missing,
           [name FOR name IN names IF NOT list_contains(expected, name)] AS unexpected
    FROM files
)
SELECT file_id, has_header, len(names)::INT AS columns_in_file,
       if(missing = [], 'none', array_to_string(missing, ', ')) AS missing_columns,
       if(unexpected = [], 'none', array_to_string(unexpected, ', ')) AS unexpected_columns,
       missing = [] AS accepted, data_lines
FROM compared
