-- Every pair of event version and known customer that the monthly activity counts.
SELECT
    customer_id, customer_sk, activity_name,
    activity_timestamp::DATE AS day,
    strftime(activity_timestamp, '%Y-%m') AS activity_month,
    greatest(load_ts, link_load_ts) AS arrival
FROM sat_activity_details
JOIN linked_customers ON entity = 'activity' AND entity_hk = activity_hk
WHERE activity_name IS NOT NULL AND activity_timestamp IS NOT NULL AND customer_id IS NOT NULL
