SELECT
    account_id, customer_number, load_ts, account_hk,
    upper(md5(upper(
        coalesce(customer_number, '^^') || '||' || coalesce(account_id, '^^')
    ))) AS link_hk,
    upper(md5(upper(
        coalesce(account_id, '^^') || '||' || strftime(load_ts, '%Y-%m-%d %H:%M:%S.%f0')
    ))) AS version_hk,
    hash_diff
FROM hashed_accounts
