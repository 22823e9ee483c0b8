-- The customers, splits and labels of risk_model_scores; the scores are the model's own.
WITH troubled AS (
    SELECT upper(customer_number) AS person FROM raw_deposit
    WHERE load_ts >= '2024-07-02' AND balance < 0
    UNION
    SELECT upper(customer_number) FROM raw_card
    WHERE load_ts >= '2024-07-02' AND upper(status) = 'BLOCKED'
)
SELECT DISTINCT
    upper(customer_number) AS customer_number,
    if(right(md5(upper(customer_number)), 1) IN ('0', '1', '2', '3'), 'test', 'train') AS split,
    (person IS NOT NULL)::INT AS label
FROM raw_customer
LEFT JOIN troubled ON person = upper(customer_number)
WHERE load_ts < '2024-07-02' AND customer_number IS NOT NULL
