SELECT * EXCLUDE (account_id, customer_number) FROM hashed_accounts
QUALIFY rank() OVER (PARTITION BY account_hk, hash_diff ORDER BY load_ts) = 1
