SELECT
    * EXCLUDE (record_source),
    ('0x' || md5('99' || upper(coalesce(event_id, '^^')))[:8])::BIGINT AS draw
FROM raw_activity
WHERE draw < 0.02 * 4294967296
