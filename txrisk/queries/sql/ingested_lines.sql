WITH lines AS ($delivery_fields),
data AS (
    SELECT line.*, header.fields AS names
    FROM lines AS line LEFT JOIN (FROM lines WHERE line_no = 0) AS header USING (file_id)
    WHERE line.line_no <> 0 AND line.line_text <> ''
),
cells AS (
    SELECT file_id, line_no, name, fields[list_position(names, name)] AS text,
           CASE WHEN data_type = 'string' THEN nullif(text, '')
                WHEN lower(trim(text, ' ')) NOT IN ('', 'nan') THEN trim(text, ' ') END AS cell,
           CASE WHEN cell IS NULL OR data_type = 'string' THEN TRUE
                WHEN data_type = 'double'
                THEN regexp_full_match(lower(cell), '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf)')
                WHEN NOT regexp_full_match(cell, '[+-]?\d+(\.0*)?') THEN FALSE
                WHEN data_type = 'int' THEN try_cast(cell AS INT) IS NOT NULL
                ELSE try_cast(cell AS TINYINT) IS NOT NULL END AS readable
    FROM data JOIN ($source_columns) ON list_contains(names, name)
),
records AS (
    SELECT file_id, line_no, map(list(name), list(cell)) AS record, bool_and(readable) AS readable
    FROM cells GROUP BY file_id, line_no
),
judged AS (
    SELECT file_id, line_no,
           CASE WHEN NOT accepted THEN 'bad_file'
                WHEN len(fields) = len(names) AND readable THEN 'loaded'
                ELSE 'bad_line' END AS status,
           CASE WHEN status = 'loaded' THEN record END AS r
    FROM data JOIN ($delivery_schema_check) USING (file_id)
    LEFT JOIN records USING (file_id, line_no)
)
SELECT file_id, line_no, status, r['step']::INT AS step, r['type'] AS type,
       r['amount']::DOUBLE AS amount, r['category'] AS category, r['nameOrig'] AS nameOrig,
       r['nameDest'] AS nameDest, r['oldbalanceOrg']::DOUBLE AS oldbalanceOrg,
       r['newbalanceOrig']::DOUBLE AS newbalanceOrig, r['isFraud']::TINYINT AS isFraud,
       r['isMoneyLaundering']::TINYINT AS isMoneyLaundering,
       r['laundering_typology'] AS laundering_typology, r['metadata'] AS metadata,
       r['fraud_probability']::DOUBLE AS fraud_probability, r['hour']::TINYINT AS hour,
       r['day_of_week']::TINYINT AS day_of_week, r['day_of_month']::TINYINT AS day_of_month,
       r['month']::TINYINT AS month
FROM judged
