-- Every row of the monthly summaries, once per kind of holding.
SELECT
    customer_number, snapshot_month, 'CA' AS kind, count_ca_acct::BIGINT AS held,
    avg_ca_balance AS average
FROM monthly_deposit
UNION ALL
SELECT customer_number, snapshot_month, 'TD', count_td_acct, avg_td_balance FROM monthly_deposit
UNION ALL
SELECT customer_number, snapshot_month, 'CR', count_creditcard, NULL FROM monthly_card
UNION ALL
SELECT customer_number, snapshot_month, 'DE', count_debitcard, NULL FROM monthly_card
UNION ALL
SELECT customer_number, snapshot_month, 'LN', count_of_loan, avg_loan_amount FROM monthly_lending
