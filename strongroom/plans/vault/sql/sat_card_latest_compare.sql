WITH kept AS (
    SELECT * FROM hashed_cards
    QUALIFY row_number() OVER (PARTITION BY card_hk, load_ts ORDER BY hash_diff) = 1
), versions AS (
    SELECT * FROM kept
    QUALIFY hash_diff IS DISTINCT FROM lag(hash_diff) OVER (PARTITION BY card_hk ORDER BY load_ts)
)
SELECT
    card_hk, load_ts, hash_diff, status,
    (row_number() OVER by_load)::INT AS version_no,
    lag(status) OVER by_load AS previous_status,
    (EXISTS (
        SELECT 1 FROM versions e
        WHERE e.card_hk = v.card_hk AND e.hash_diff = v.hash_diff AND e.load_ts < v.load_ts
    ))::INT AS is_return
FROM versions v
WINDOW by_load AS (PARTITION BY card_hk ORDER BY load_ts)
