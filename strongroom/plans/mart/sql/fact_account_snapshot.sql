SELECT
    upper(md5(upper(
        coalesce(business_key, '^^') || '||' || coalesce(snapshot_month::TEXT, '^^')
    ))) AS fact_account_snapshot_sk,
    business_key AS account_id, customer_id, customer_sk,
    strftime(snapshot_month, '%Y%m%d')::INT AS date_id,
    snapshot_month, account_type, open_date, close_date, is_open, balance, is_balance_suspect,
    if(account_type = 'CURRENT', balance, NULL) AS current_account_balance,
    if(account_type = 'TERM_DEPOSIT', balance, NULL) AS term_deposit_balance
FROM sat_account_details
JOIN linked_customers ON entity = 'account' AND entity_hk = account_hk
