SELECT DISTINCT ON (account_hk, snapshot_month) * FROM sat_account_details
WHERE snapshot_month IS NOT NULL
ORDER BY load_ts DESC, hash_diff
