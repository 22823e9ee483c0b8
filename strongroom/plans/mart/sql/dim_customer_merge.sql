SELECT
    dim_customer_sk, customer_id, hash_diff,
    (row_number() OVER (PARTITION BY customer_hk ORDER BY valid_from))::INT AS version_no,
    valid_from, valid_to, current_flag
FROM dim_customer
JOIN sat_customer_details
    ON customer_hk = upper(md5(upper(coalesce(customer_id, '^^')))) AND load_ts = valid_from
