SELECT
    upper(md5(upper(coalesce(event_id, '^^')))) AS activity_hk,
    upper(md5(
        coalesce(activity_name, '^^') || '||'
        || coalesce(strftime(parsed_time, '%Y-%m-%d %H:%M:%S.%f0'), '^^')
    )) AS hash_diff,
    activity_name,
    (activity_name IS NULL)::INT AS is_activity_name_null,
    parsed_time AS activity_timestamp,
    (r.activity_timestamp IS NULL)::INT AS is_timestamp_null,
    (r.activity_timestamp IS NOT NULL AND parsed_time IS NULL)::INT AS is_timestamp_unparseable,
    record_source, load_ts, event_id, customer_number
FROM raw_activity r
LEFT JOIN event_time_readings ON time_text = r.activity_timestamp
