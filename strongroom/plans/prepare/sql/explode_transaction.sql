SELECT
    'TX_' || upper(md5(
        format('{}_{}_{}_{}', customer_number, trans_date, coalesce(trans_hour::TEXT, ''), n)
    ))[:30] AS txn_id,
    customer_number, trans_lv1, trans_lv2, part AS trans_amount,
    trans_date + to_minutes(trans_hour::BIGINT * 60 + (n - 1) % 60) AS trans_timestamp
FROM split_transactions
