WITH listed AS ($split_rows),
answers AS (
    SELECT (SELECT coalesce(avg(true_label), 0) > 0.5 FROM listed WHERE split = 'train')::TINYINT
               AS grp,
           true_label
    FROM listed WHERE split = 'validation'
),
scored AS (SELECT *, grp AS score FROM answers),
thresholds AS (SELECT DISTINCT grp, 0.5::DOUBLE AS threshold FROM scored)
SELECT 'Majority_Class_Benchmark' AS model_name, grp AS majority_label, * EXCLUDE (grp, threshold)
FROM ($measures)
