SELECT min(step) AS step_min, max(step) AS step_max, count(DISTINCT step) AS unique_steps,
       min(hour)::INT AS hour_min, max(hour)::INT AS hour_max,
       coalesce(array_to_string(list_sort(list(DISTINCT month)), ', '), '') AS months_present,
       coalesce(array_to_string(list_sort(list(DISTINCT day_of_week)), ', '), '')
           AS day_of_week_present
FROM raw_transactions
