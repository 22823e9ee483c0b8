WITH hashed AS (
    SELECT 'transaction' AS entity, transaction_hk AS hub_hk, txn_id AS id, hash_diff, load_ts
    FROM hashed_transactions
    UNION ALL
    SELECT 'activity', activity_hk, event_id, hash_diff, load_ts FROM hashed_events
)
SELECT
    entity, hub_hk, upper(id) AS business_key,
    count(*) AS row_count,
    count(DISTINCT load_ts) AS load_count,
    count(DISTINCT hash_diff) AS version_count,
    CASE
        WHEN version_count = 1 THEN 'REPEAT'
        WHEN max(in_load) > 1 THEN 'COLLISION'
        ELSE 'CORRECTION'
    END AS duplicate_kind
FROM (
    SELECT *, count(DISTINCT hash_diff) OVER (PARTITION BY entity, hub_hk, load_ts) AS in_load
    FROM hashed
    WHERE id IS NOT NULL
)
GROUP BY entity, hub_hk, business_key
HAVING count(*) > 1
