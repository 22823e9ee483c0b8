SELECT
    upper(md5(upper(currency_code))) AS currency_sk,
    currency_code,
    coalesce(known_name, 'Other') AS currency_name,
    (currency_code = 'VND')::INT AS is_domestic
FROM (SELECT DISTINCT coalesce(currency, 'VND') AS currency_code FROM sat_transaction_details)
LEFT JOIN (
    VALUES ('VND', 'Vietnamese Dong'), ('USD', 'US Dollar'), ('EUR', 'Euro'),
        ('GBP', 'British Pound')
) AS known (currency_code, known_name) USING (currency_code)
