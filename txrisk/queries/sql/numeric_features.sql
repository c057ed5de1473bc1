-- The numeric model features in order: seven inputs, then the derived ones.
SELECT unnest(names) AS name, (generate_subscripts(names, 1) - 1)::INT AS feature_no
FROM (SELECT [
    'amount', 'oldbalanceOrg', 'newbalanceOrig', 'hour', 'day_of_week', 'day_of_month', 'month',
    'balance_change_orig', 'balance_change_minus_amount', 'amount_to_oldbalance_ratio',
    'amount_to_newbalance_ratio', 'balance_change_to_oldbalance_ratio', 'is_zero_oldbalanceOrg',
    'is_zero_newbalanceOrig', 'log_amount', 'log_oldbalanceOrg', 'log_newbalanceOrig',
    'log_abs_balance_change'
] AS names)
