SELECT entity, format(pattern, entity) AS table_name
FROM (SELECT unnest(['customer', 'account', 'card', 'loan', 'transaction', 'activity']) AS entity)
JOIN (SELECT unnest(['hub_{}', 'lnk_customer_{}', 'sat_{}_details']) AS pattern)
    ON entity <> 'customer' OR pattern NOT LIKE 'lnk%'
