SELECT
    upper(txn_id) AS txn_id, upper(t.customer_number) AS customer_number, trans_timestamp,
    max(activity_timestamp) AS login_timestamp,
    (max(activity_timestamp) IS NULL)::INT AS is_unmatched
FROM hashed_transactions t
LEFT JOIN hashed_events e
    ON activity_name = 'LOGIN'
    AND upper(e.customer_number) = upper(t.customer_number)
    AND activity_timestamp BETWEEN trans_timestamp - INTERVAL 30 MINUTES AND trans_timestamp
WHERE txn_id IS NOT NULL AND t.customer_number IS NOT NULL AND trans_timestamp IS NOT NULL
GROUP BY ALL
