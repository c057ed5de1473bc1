-- The id, model inputs and label of every raw row, with NaN as null.
SELECT row_id, type, if(isnan(amount), NULL, amount) AS amount, category,
       if(isnan(oldbalanceOrg), NULL, oldbalanceOrg) AS oldbalanceOrg,
       if(isnan(newbalanceOrig), NULL, newbalanceOrig) AS newbalanceOrig,
       hour, day_of_week, day_of_month, month, isMoneyLaundering
FROM raw_transactions
