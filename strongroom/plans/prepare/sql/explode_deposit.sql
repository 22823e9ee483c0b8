SELECT
    holding_id AS account_id, customer_number, snapshot_month,
    if(kind = 'CA', 'CURRENT', 'TERM_DEPOSIT') AS account_type,
    amount AS balance, open_date, close_date
FROM monthly_holdings
WHERE kind IN ('CA', 'TD')
