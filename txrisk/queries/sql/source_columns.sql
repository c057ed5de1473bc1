-- The columns of the transaction feed and their types, in the order of the source file.
SELECT * FROM (VALUES
    (1, 'step', 'int'), (2, 'type', 'string'), (3, 'amount', 'double'), (4, 'category', 'string'),
    (5, 'nameOrig', 'string'), (6, 'nameDest', 'string'), (7, 'oldbalanceOrg', 'double'),
    (8, 'newbalanceOrig', 'double'), (9, 'isFraud', 'tinyint'),
    (10, 'isMoneyLaundering', 'tinyint'), (11, 'laundering_typology', 'string'),
    (12, 'metadata', 'string'), (13, 'fraud_probability', 'double'), (14, 'hour', 'tinyint'),
    (15, 'day_of_week', 'tinyint'), (16, 'day_of_month', 'tinyint'), (17, 'month', 'tinyint')
) AS source_columns (place, name, data_type)
