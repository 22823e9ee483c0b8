SELECT
    entity,
    upper(md5(upper(
        coalesce(customer_number, '^^') || '||' || coalesce(business_key, '^^')
    ))) AS link_hk,
    upper(md5(upper(coalesce(customer_number, '^^')))) AS customer_hk,
    upper(md5(upper(coalesce(business_key, '^^')))) AS entity_hk,
    record_source,
    min(load_ts) AS load_ts
FROM key_sightings
WHERE entity <> 'customer'
GROUP BY ALL
