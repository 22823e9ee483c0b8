WITH timed (table_name, id, day, load_ts) AS (
    SELECT 'raw_activity', upper(event_id), activity_timestamp::DATE, load_ts FROM hashed_events
    UNION ALL
    SELECT 'raw_transaction', upper(txn_id), trans_timestamp::DATE, load_ts FROM hashed_transactions
), classed AS (
    SELECT
        *,
        (
            SELECT max(e.load_ts)::DATE FROM timed e
            WHERE e.table_name = t.table_name AND e.load_ts < t.load_ts
        ) - day AS gap,
        EXISTS (
            SELECT 1 FROM timed e
            WHERE e.table_name = t.table_name AND e.id = t.id AND e.load_ts < t.load_ts
        ) AS again
    FROM timed t
)
SELECT
    table_name, load_ts,
    count(*) AS row_count,
    count(*) FILTER (again) AS redelivered_rows,
    count(*) FILTER (NOT again AND day IS NULL) AS untimed_rows,
    count(*) FILTER (NOT again AND gap > 0) AS late_rows,
    row_count - redelivered_rows - untimed_rows - late_rows AS on_time_rows,
    (max(gap) FILTER (NOT again AND gap > 0))::INT AS max_days_late
FROM classed
GROUP BY table_name, load_ts
