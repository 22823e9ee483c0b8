SELECT
    holding_id AS loan_id, customer_number, amount AS loan_amount,
    open_date AS disbursement_date, close_date AS payoff_date
FROM monthly_holdings
WHERE kind = 'LN'
