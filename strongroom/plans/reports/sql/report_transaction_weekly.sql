SELECT
    year, week_of_year,
    min(calendar_date) AS first_active_date,
    count(*) AS txn_count,
    count(*) FILTER (is_weekend = 1 OR is_public_holiday = 1) AS day_off_count,
    count(*) FILTER (amount_vnd IS NULL) AS unpriced_count,
    coalesce(sum(amount_vnd), 0) AS total_vnd
FROM latest_transactions
JOIN fx_convert USING (transaction_hk)
JOIN dim_date ON calendar_date = trans_timestamp::DATE
GROUP BY ALL
