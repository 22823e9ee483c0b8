WITH kept AS (
    SELECT * FROM hashed_customers
    QUALIFY row_number() OVER (PARTITION BY customer_hk, load_ts ORDER BY hash_diff) = 1
)
SELECT * FROM kept
QUALIFY rank() OVER (PARTITION BY customer_hk, hash_diff ORDER BY load_ts) = 1
