SELECT
    'deposit' AS table_name, (SELECT count(*) FROM monthly_deposit) AS source_rows,
    count(*) AS rows_written, count(DISTINCT account_id) AS distinct_ids,
    count(DISTINCT customer_number) AS customer_count, sum(balance) AS amount_total
FROM explode_deposit
UNION ALL
SELECT
    'card', (SELECT count(*) FROM monthly_card),
    count(*), count(DISTINCT card_id), count(DISTINCT customer_number), NULL
FROM explode_card
UNION ALL
SELECT
    'lending', (SELECT count(*) FROM monthly_lending),
    count(*), count(DISTINCT loan_id), count(DISTINCT customer_number), sum(loan_amount)
FROM explode_lending
UNION ALL
SELECT
    'activity', (SELECT count(*) FROM hourly_activity),
    count(*), count(DISTINCT event_id), count(DISTINCT customer_number), NULL
FROM explode_activity
UNION ALL
SELECT
    'transaction', (SELECT count(*) FROM hourly_transaction),
    count(*), count(DISTINCT txn_id), count(DISTINCT customer_number), sum(trans_amount)
FROM explode_transaction
