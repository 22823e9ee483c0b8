-- Each delivered spelling of an event or transaction time, and the time it stands for.
SELECT DISTINCT
    coalesce(activity_timestamp, trans_timestamp) AS time_text,
    coalesce(activity_timestamp_time, trans_timestamp_time) AS parsed_time
FROM typed_rows
