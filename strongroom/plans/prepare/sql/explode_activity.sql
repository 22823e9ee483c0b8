SELECT
    'EV_' || upper(md5(
        format('{}_{}_{}_{}', customer_number, activity_date, coalesce(activity_hour::TEXT, ''), n)
    ))[:30] AS event_id,
    customer_number, activity_name,
    activity_date + to_minutes(activity_hour::BIGINT * 60 + (n - 1) % 60) AS activity_timestamp
FROM (SELECT *, unnest(generate_series(1, activity_no)) AS n FROM hourly_activity)
