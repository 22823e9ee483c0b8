SELECT
    entity, upper(md5(upper(coalesce(business_key, '^^')))) AS hub_hk, business_key,
    record_source, load_ts
FROM key_sightings
QUALIFY row_number() OVER (
    PARTITION BY entity, hub_hk ORDER BY load_ts, business_key NULLS LAST
) = 1
