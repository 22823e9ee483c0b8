SELECT
    upper(md5(upper(coalesce(account_id, '^^')))) AS account_hk,
    upper(md5(array_to_string([coalesce(v, '^^') FOR v IN [
        left(account_type, 255), balance::TEXT, open_date::TEXT, close_date::TEXT,
        snapshot_month::TEXT
    ]], '||'))) AS hash_diff,
    balance,
    coalesce(balance <= 0, false)::INT AS is_balance_suspect,
    account_type, snapshot_month, open_date, close_date,
    (close_date IS NULL)::INT AS is_open,
    record_source, load_ts, account_id, customer_number
FROM raw_deposit
