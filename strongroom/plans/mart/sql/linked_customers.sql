-- Each link with its business key and, where the customer is known, their current dimension row.
SELECT
    l.entity, l.entity_hk, l.load_ts AS link_load_ts, product.business_key,
    d.customer_id, d.dim_customer_sk AS customer_sk
FROM vault_links l
JOIN vault_hubs product ON product.entity = l.entity AND product.hub_hk = l.entity_hk
LEFT JOIN vault_hubs holder ON holder.entity = 'customer' AND holder.hub_hk = l.customer_hk
LEFT JOIN dim_customer d ON d.customer_id = holder.business_key AND d.current_flag = 1
