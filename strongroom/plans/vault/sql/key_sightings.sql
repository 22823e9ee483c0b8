-- Every raw row, reduced to its entity, its business key and its customer.
SELECT
    'customer' AS entity, customer_number AS business_key, customer_number, record_source, load_ts
FROM raw_customer
UNION ALL SELECT 'account', account_id, customer_number, record_source, load_ts FROM raw_deposit
UNION ALL SELECT 'card', card_id, customer_number, record_source, load_ts FROM raw_card
UNION ALL SELECT 'loan', loan_id, customer_number, record_source, load_ts FROM raw_lending
UNION ALL SELECT 'transaction', txn_id, customer_number, record_source, load_ts FROM raw_transaction
UNION ALL SELECT 'activity', event_id, customer_number, record_source, load_ts FROM raw_activity
