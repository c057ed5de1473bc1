-- By brute force: every positive is compared with every other.
WITH positives AS (FROM ($preprocessed_rows) WHERE split = 'train' AND true_label = 1),
deviations AS (
    SELECT stddev_pop(x) AS deviation
    FROM (SELECT unnest(scaled) AS x, generate_subscripts(scaled, 1) AS feature FROM positives)
    GROUP BY feature
),
pairs AS (
    SELECT one.row_id, other.row_id AS neighbour_id,
           sqrt(list_distance(one.scaled, other.scaled) ** 2
                + (SELECT median(deviation) FROM deviations) ** 2
                  * ((one.type_code <> other.type_code)::INT
                     + (one.category_code <> other.category_code)::INT)) AS distance
    FROM positives AS one JOIN positives AS other ON one.row_id <> other.row_id
)
SELECT row_id,
       row_number() OVER (PARTITION BY row_id ORDER BY round(distance, 10), neighbour_id)::INT
           AS neighbour_rank,
       neighbour_id, distance
FROM pairs
QUALIFY neighbour_rank <= 5
