WITH cells AS (
    SELECT * FROM cleaned_rows UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (customer_number, account_id, card_id, loan_id, event_id, txn_id)
    )
), tests AS (
    SELECT
        table_name, column_name, 'not_null' AS test_kind, count(load_ts) - count(cell) AS failures
    FROM delivered_columns
    LEFT JOIN cells USING (table_name, column_name)
    WHERE column_name
        IN ('customer_number', 'account_id', 'card_id', 'loan_id', 'event_id', 'txn_id')
    GROUP BY ALL
    UNION ALL
    SELECT 'base_transaction', 'txn_id', 'unique', count(txn_id)
    FROM (SELECT txn_id FROM cleaned_rows GROUP BY txn_id HAVING count(*) > 1)
)
SELECT
    table_name, column_name, test_kind, 'error' AS severity, failures,
    if(failures = 0, 'pass', 'error') AS status
FROM tests
