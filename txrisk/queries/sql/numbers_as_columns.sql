-- A select list that spreads the list `numbers` over the names of the numeric features.
numbers[1] AS amount, numbers[2] AS oldbalanceOrg, numbers[3] AS newbalanceOrig,
numbers[4] AS hour, numbers[5] AS day_of_week, numbers[6] AS day_of_month, numbers[7] AS month,
numbers[8] AS balance_change_orig, numbers[9] AS balance_change_minus_amount,
numbers[10] AS amount_to_oldbalance_ratio, numbers[11] AS amount_to_newbalance_ratio,
numbers[12] AS balance_change_to_oldbalance_ratio, numbers[13] AS is_zero_oldbalanceOrg,
numbers[14] AS is_zero_newbalanceOrig, numbers[15] AS log_amount,
numbers[16] AS log_oldbalanceOrg, numbers[17] AS log_newbalanceOrig,
numbers[18] AS log_abs_balance_change
