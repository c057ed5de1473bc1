-- Every distinct delivered line with its unquoted fields; null when its quoting is broken.
SELECT *,
       CASE WHEN line_text = '' THEN []
            WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
                if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
            ] END AS fields
FROM (SELECT DISTINCT * FROM delivery_lines)
