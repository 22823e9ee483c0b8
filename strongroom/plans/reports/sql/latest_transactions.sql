SELECT DISTINCT ON (transaction_hk) * FROM sat_transaction_details ORDER BY load_ts DESC, hash_diff
