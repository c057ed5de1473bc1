SELECT count(*) AS row_count, count(metadata) AS rows_with_metadata,
       floor(avg(length(metadata)))::BIGINT AS mean_characters_per_row,
       max(length(metadata)) AS max_characters_per_row,
       count(*) FILTER (contains(metadata, 'risk_score')) AS rows_with_risk_score,
       count(*) FILTER (contains(metadata, 'layering')) AS rows_with_layering,
       rows_with_risk_score > 0 AS contains_risk_score_field,
       rows_with_layering > 0 AS contains_layering_field
FROM raw_transactions
