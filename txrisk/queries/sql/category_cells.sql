-- One row per raw row and categorical feature.
SELECT row_id, name, level
FROM raw_transactions UNPIVOT INCLUDE NULLS (level FOR name IN (type, category))
