SELECT
    txn_id, f.customer_id, trans_timestamp, dim_customer_sk AS version_sk, verify_method,
    staff_flag, current_flag,
    CASE
        WHEN f.customer_id IS NULL THEN 'NO_CUSTOMER'
        WHEN trans_timestamp IS NULL THEN 'NO_TIME'
        WHEN dim_customer_sk IS NULL THEN 'NO_VERSION'
        ELSE 'MATCHED'
    END AS match_status
FROM fact_transactions f
LEFT JOIN dim_customer d
    ON d.customer_id = f.customer_id
    AND trans_timestamp >= valid_from AND trans_timestamp < valid_to
