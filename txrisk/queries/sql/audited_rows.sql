-- The audited columns of every raw row, with NaN as null.
SELECT * EXCLUDE (row_id, metadata) REPLACE (
    if(isnan(amount), NULL, amount) AS amount,
    if(isnan(oldbalanceOrg), NULL, oldbalanceOrg) AS oldbalanceOrg,
    if(isnan(newbalanceOrig), NULL, newbalanceOrig) AS newbalanceOrig,
    if(isnan(fraud_probability), NULL, fraud_probability) AS fraud_probability
)
FROM raw_transactions
