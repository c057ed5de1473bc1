-- Every raw row with its derived features; NaN and infinities end up as null.
WITH derived AS (
    SELECT row_id, amount, oldbalanceOrg, newbalanceOrig,
           oldbalanceOrg - newbalanceOrig AS balance_change_orig,
           balance_change_orig - amount AS balance_change_minus_amount,
           if(oldbalanceOrg > 0, amount / oldbalanceOrg, 0) AS amount_to_oldbalance_ratio,
           if(newbalanceOrig > 0, amount / newbalanceOrig, 0) AS amount_to_newbalance_ratio,
           if(oldbalanceOrg > 0, balance_change_orig / oldbalanceOrg, 0)
               AS balance_change_to_oldbalance_ratio,
           ln(1 + if(amount < 0, 0, amount)) AS log_amount,
           ln(1 + if(oldbalanceOrg < 0, 0, oldbalanceOrg)) AS log_oldbalanceOrg,
           ln(1 + if(newbalanceOrig < 0, 0, newbalanceOrig)) AS log_newbalanceOrig,
           ln(1 + abs(balance_change_orig)) AS log_abs_balance_change
    FROM ($raw_inputs)
),
finite AS (
    SELECT row_id, if(isfinite(COLUMNS(* EXCLUDE (row_id))), COLUMNS(* EXCLUDE (row_id)), NULL)
    FROM derived
)
SELECT row_id, type, finite.amount, category, finite.oldbalanceOrg, finite.newbalanceOrig,
       hour, day_of_week, day_of_month, month, isMoneyLaundering,
       balance_change_orig, balance_change_minus_amount, amount_to_oldbalance_ratio,
       amount_to_newbalance_ratio, balance_change_to_oldbalance_ratio,
       if(finite.oldbalanceOrg = 0, 1, 0)::TINYINT AS is_zero_oldbalanceOrg,
       if(finite.newbalanceOrig = 0, 1, 0)::TINYINT AS is_zero_newbalanceOrig,
       log_amount, log_oldbalanceOrg, log_newbalanceOrig, log_abs_balance_change
FROM finite JOIN raw_transactions USING (row_id)
