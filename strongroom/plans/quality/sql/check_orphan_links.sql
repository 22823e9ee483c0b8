WITH numbers AS (
    SELECT DISTINCT
        upper(md5(upper(coalesce(customer_number, '^^')))) AS customer_hk,
        upper(customer_number) AS customer_number
    FROM key_sightings
)
SELECT
    entity, customer_hk, customer_number, count(*) AS link_count,
    min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts
FROM vault_links
JOIN numbers USING (customer_hk)
WHERE customer_hk NOT IN (SELECT hub_hk FROM vault_hubs WHERE entity = 'customer')
GROUP BY ALL
