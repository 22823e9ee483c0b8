SELECT
    upper(md5(upper(customer_id || '||' || activity_month))) AS fact_activity_monthly_sk,
    customer_id, customer_sk,
    (replace(activity_month, '-', '') || '01')::INT AS date_id,
    activity_month,
    count(*) AS total_events,
    count(DISTINCT day) AS active_days,
    min(day) AS first_activity_date,
    max(day) AS last_activity_date,
    count(*) FILTER (activity_name = 'TRANSFER_INTERNAL_ACCOUNT') AS transfer_internal_count,
    first(dayname(day) ORDER BY on_weekday DESC, dayofweek(day)) AS peak_weekday,
    max(on_weekday) AS peak_weekday_count,
    count(*) / count(DISTINCT day) AS avg_events_per_active_day
FROM (
    SELECT *, count(*) OVER (PARTITION BY customer_id, activity_month, dayofweek(day)) AS on_weekday
    FROM counted_events
)
GROUP BY customer_id, customer_sk, activity_month
