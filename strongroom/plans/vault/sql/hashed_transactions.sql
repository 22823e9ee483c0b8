WITH cleaned AS (
    SELECT
        * REPLACE (
            upper(trans_lv1) AS trans_lv1,
            upper(trans_lv2) AS trans_lv2,
            CASE WHEN trans_amount > 0 THEN trans_amount END AS trans_amount,
            parsed_time AS trans_timestamp
        ),
        coalesce(trans_amount <= 0, false)::INT AS is_amount_suspect,
        (trans_timestamp IS NULL)::INT AS is_timestamp_null
    FROM raw_transaction
    LEFT JOIN event_time_readings ON time_text = trans_timestamp
)
SELECT
    upper(md5(upper(coalesce(txn_id, '^^')))) AS transaction_hk,
    upper(md5(array_to_string([coalesce(v, '^^') FOR v IN [
        trans_lv1, trans_lv2, trans_amount::TEXT,
        strftime(trans_timestamp, '%Y-%m-%d %H:%M:%S.%f0'), currency, fin_inst_id
    ]], '||'))) AS hash_diff,
    trans_lv1, trans_lv2, trans_amount, is_amount_suspect, trans_timestamp, is_timestamp_null,
    coalesce(CASE trans_lv1
        WHEN 'PAYMENT' THEN trans_lv2 LIKE 'TRANSFER%'
        WHEN 'TRANSFER' THEN trans_lv2 LIKE 'PAYMENT%'
        WHEN 'WITHDRAWAL' THEN trans_lv2 LIKE 'DEPOSIT%'
    END, false)::INT AS is_lv_mismatch,
    currency, fin_inst_id, fin_inst_name, record_source, load_ts, txn_id, customer_number
FROM cleaned
