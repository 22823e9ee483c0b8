WITH hashed AS (
    SELECT 'customer' AS entity, customer_hk AS hub_hk, hash_diff, load_ts FROM hashed_customers
    UNION ALL SELECT 'card', card_hk, hash_diff, load_ts FROM hashed_cards
    UNION ALL SELECT 'loan', loan_hk, hash_diff, load_ts FROM hashed_loans
), states AS (
    SELECT entity, hub_hk, load_ts, list_sort(list(DISTINCT hash_diff)) AS state
    FROM hashed
    GROUP BY ALL
), compared AS (
    SELECT *, lag(state) OVER (PARTITION BY entity, hub_hk ORDER BY load_ts) AS earlier
    FROM (SELECT DISTINCT entity, hub_hk FROM hashed)
    JOIN (SELECT DISTINCT entity, load_ts FROM hashed) USING (entity)
    LEFT JOIN states USING (entity, hub_hk, load_ts)
)
SELECT
    entity, hub_hk, load_ts,
    CASE WHEN earlier IS NULL THEN 'INSERT' WHEN state IS NULL THEN 'DELETE' ELSE 'UPDATE' END
        AS change_type
FROM compared
WHERE state IS DISTINCT FROM earlier
