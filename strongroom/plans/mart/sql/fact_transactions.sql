SELECT
    upper(md5(upper(coalesce(business_key, '^^')))) AS fact_txn_sk,
    business_key AS txn_id, customer_sk, customer_id,
    strftime(trans_timestamp, '%Y%m%d')::INT AS date_id,
    upper(md5(upper(coalesce(currency, 'VND')))) AS currency_sk,
    upper(md5(upper(fin_inst_id))) AS fin_inst_sk,
    trans_amount, trans_lv1 AS transaction_category, trans_lv2 AS transaction_subcategory,
    trans_timestamp, hour(trans_timestamp)::INT AS trans_hour,
    is_amount_suspect, is_lv_mismatch, is_timestamp_null
FROM sat_transaction_details
JOIN linked_customers ON entity = 'transaction' AND entity_hk = transaction_hk
