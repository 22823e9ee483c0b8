SELECT
    snapshot_ts, loan_hk, load_ts AS version_load_ts, hash_diff, loan_amount, payoff_date,
    count(DISTINCT hash_diff) OVER (PARTITION BY snapshot_ts, loan_hk) AS versions_known
FROM sat_loan_details
JOIN (SELECT DISTINCT load_ts AS snapshot_ts FROM base_lending) ON load_ts <= snapshot_ts
QUALIFY row_number() OVER (PARTITION BY snapshot_ts, loan_hk ORDER BY load_ts DESC, hash_diff) = 1
