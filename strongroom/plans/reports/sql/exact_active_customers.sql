-- The true figures that approx_active_customers estimates.
WITH visits AS (
    SELECT activity_timestamp::DATE AS day, upper(customer_number) AS customer
    FROM hashed_events
    WHERE activity_timestamp IS NOT NULL AND customer_number IS NOT NULL
), days AS (
    SELECT
        day AS activity_date, count(*) AS event_count, count(DISTINCT customer) AS daily_customers
    FROM visits
    GROUP BY ALL
)
SELECT
    *,
    (
        SELECT count(DISTINCT customer) FROM visits
        WHERE day BETWEEN activity_date - 29 AND activity_date
    ) AS customers_30d
FROM days
