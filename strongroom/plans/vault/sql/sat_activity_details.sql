SELECT * EXCLUDE (event_id, customer_number) FROM hashed_events
QUALIFY rank() OVER (PARTITION BY activity_hk, hash_diff ORDER BY load_ts) = 1
