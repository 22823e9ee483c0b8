SELECT
    holding_id AS card_id, customer_number, if(kind = 'CR', 'CREDIT', 'DEBIT') AS card_type,
    open_date AS issue_date, 'ACTIVE' AS status
FROM monthly_holdings
WHERE kind IN ('CR', 'DE')
