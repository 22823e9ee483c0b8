SELECT
    transaction_hk, business_key AS txn_id, hash_diff, trans_lv1, trans_lv2, trans_amount,
    trans_timestamp, currency, fin_inst_id,
    min(s.load_ts) OVER (PARTITION BY transaction_hk) AS first_load_ts,
    s.load_ts AS last_load_ts,
    (count(DISTINCT s.load_ts) OVER (PARTITION BY transaction_hk) - 1)::INT AS update_count
FROM sat_transaction_details s
JOIN vault_hubs ON entity = 'transaction' AND hub_hk = transaction_hk
QUALIFY row_number() OVER (PARTITION BY transaction_hk ORDER BY s.load_ts DESC, hash_diff) = 1
