WITH app_events AS (
    SELECT DISTINCT
        upper(customer_number) AS customer_number, upper(event_id), activity_name,
        activity_timestamp AS happened
    FROM hashed_events
    WHERE customer_number IS NOT NULL AND activity_timestamp IS NOT NULL
), starts AS (
    SELECT customer_number, happened AS session_start
    FROM app_events
    QUALIFY coalesce(
        happened >= lag(happened) OVER (PARTITION BY customer_number ORDER BY happened)
            + INTERVAL 30 MINUTES,
        true
    )
)
SELECT
    e.customer_number, session_start,
    max(happened) AS session_end,
    count(*) AS event_count,
    count(*) FILTER (activity_name = 'TRANSFER_INTERNAL_ACCOUNT') AS transfer_internal_count
FROM app_events e
ASOF JOIN starts s ON s.customer_number = e.customer_number AND happened >= session_start
GROUP BY ALL
