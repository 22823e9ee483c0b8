SELECT
    calendar_date,
    upper(coalesce(currency, 'VND')) AS currency_code,
    trans_lv1 AS transaction_category,
    is_weekend, is_public_holiday,
    count(*) AS txn_count,
    count(*) - count(trans_amount) AS unpriced_count,
    count(*) FILTER (is_lv_mismatch = 1) AS mismatch_count,
    coalesce(sum(trans_amount), 0) AS amount_total
FROM latest_transactions
JOIN dim_date ON calendar_date = trans_timestamp::DATE
GROUP BY ALL
