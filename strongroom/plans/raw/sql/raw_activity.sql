SELECT
    left(event_id, 50) AS event_id,
    left(customer_number, 50) AS customer_number,
    left(activity_name, 100) AS activity_name,
    left(activity_timestamp, 30) AS activity_timestamp,
    record_source,
    load_ts
FROM typed_rows
WHERE table_name = 'base_activity'
