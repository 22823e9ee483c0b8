SELECT
    left(txn_id, 50) AS txn_id,
    left(customer_number, 50) AS customer_number,
    left(trans_lv1, 100) AS trans_lv1,
    left(trans_lv2, 100) AS trans_lv2,
    trans_amount_value AS trans_amount,
    left(trans_timestamp, 30) AS trans_timestamp,
    left(currency, 10) AS currency,
    left(fin_inst_id, 50) AS fin_inst_id,
    left(fin_inst_name, 200) AS fin_inst_name,
    record_source,
    load_ts
FROM typed_rows
WHERE table_name = 'base_transaction'
