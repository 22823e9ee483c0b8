SELECT
    upper(md5(upper(
        coalesce(business_key, '^^') || '||' || strftime(s.load_ts, '%Y-%m-%d %H:%M:%S.%f0')
    ))) AS dim_customer_sk,
    business_key AS customer_id,
    client_sex, date_of_birth, (2025 - year(date_of_birth))::INT AS age, legal_id,
    client_create_date, ib_register_date, eb_register_channel, sms, verify_method, staff_flag,
    s.load_ts AS valid_from,
    lead(s.load_ts, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY hub_hk ORDER BY s.load_ts)
        AS valid_to,
    (s.load_ts = max(s.load_ts) OVER (PARTITION BY hub_hk))::INT AS current_flag
FROM sat_customer_details s
JOIN vault_hubs ON entity = 'customer' AND hub_hk = customer_hk
