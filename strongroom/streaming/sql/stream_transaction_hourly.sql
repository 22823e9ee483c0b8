SELECT
    date_trunc('hour', trans_timestamp) AS hour_start,
    upper(coalesce(currency, 'VND')) AS currency_code,
    count(*) AS version_count,
    count(*) - count(trans_amount) AS unpriced_count,
    coalesce(sum(trans_amount), 0) AS amount_total,
    max(trans_amount) AS max_amount
FROM (SELECT DISTINCT ON (transaction_hk, hash_diff) * FROM hashed_transactions)
WHERE trans_timestamp IS NOT NULL
GROUP BY ALL
