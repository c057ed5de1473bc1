WITH source AS (
    SELECT * REPLACE (
        if(isnan(amount), NULL, amount) AS amount,
        if(isnan(oldbalanceOrg), NULL, oldbalanceOrg) AS oldbalanceOrg,
        if(isnan(newbalanceOrig), NULL, newbalanceOrig) AS newbalanceOrig,
        if(isnan(risk_score), NULL, risk_score) AS risk_score
    )
    FROM scored_transactions
)
SELECT 'parquet' AS read_from, * FROM source
UNION ALL
SELECT 'csv', * REPLACE (nullif(type, '') AS type, nullif(category, '') AS category) FROM source
