SELECT * EXCLUDE (txn_id, customer_number) FROM hashed_transactions
QUALIFY rank() OVER (PARTITION BY transaction_hk, hash_diff ORDER BY load_ts) = 1
