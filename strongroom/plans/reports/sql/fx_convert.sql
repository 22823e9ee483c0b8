SELECT
    transaction_hk, upper(coalesce(currency, 'VND')) AS currency_code, trans_amount, vnd_rate,
    trans_amount::DECIMAL(38, 2) * vnd_rate AS amount_vnd
FROM latest_transactions
LEFT JOIN (
    VALUES ('VND', 1), ('USD', 25450), ('EUR', 27600), ('GBP', 32100)
) AS rates (code, vnd_rate) ON code = upper(coalesce(currency, 'VND'))
