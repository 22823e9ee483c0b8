WITH arrivals AS (
    SELECT
        customer_id, activity_month,
        min(arrival) AS first_load_ts,
        max(arrival) AS last_load_ts,
        (count(DISTINCT arrival) - 1)::INT AS restatement_count,
        count(*) FILTER (arrival > first_arrival) AS late_events
    FROM (
        SELECT *, min(arrival) OVER (PARTITION BY customer_id, activity_month) AS first_arrival
        FROM counted_events
    )
    GROUP BY ALL
)
SELECT
    customer_id, activity_month, total_events, active_days, peak_weekday, first_load_ts,
    last_load_ts, restatement_count, late_events
FROM fact_activity_monthly
JOIN arrivals USING (customer_id, activity_month)
