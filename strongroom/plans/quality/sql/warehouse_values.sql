-- Each value of each column of the tested vault and mart tables, as text, with its rows.
WITH records (table_name, record) AS (
    SELECT 'hub_' || entity, json_object(
        entity || '_hk', hub_hk,
        CASE entity
            WHEN 'customer' THEN 'customer_number'
            WHEN 'transaction' THEN 'txn_id'
            WHEN 'activity' THEN 'event_id'
            ELSE entity || '_id'
        END, business_key,
        'record_source', record_source
    ) FROM vault_hubs
    UNION ALL SELECT 'lnk_customer_' || entity, json_object(
        'lnk_customer_' || entity || '_hk', link_hk,
        'customer_hk', customer_hk,
        entity || '_hk', entity_hk
    ) FROM vault_links
    UNION ALL SELECT 'sat_customer_details', to_json(t) FROM sat_customer_details t
    UNION ALL SELECT 'sat_account_details', to_json(t) FROM sat_account_details t
    UNION ALL SELECT 'sat_card_details', to_json(t) FROM sat_card_details t
    UNION ALL SELECT 'sat_loan_details', to_json(t) FROM sat_loan_details t
    UNION ALL SELECT 'sat_transaction_details', to_json(t) FROM sat_transaction_details t
    UNION ALL SELECT 'sat_activity_details', to_json(t) FROM sat_activity_details t
    UNION ALL SELECT 'dim_customer', to_json(t) FROM dim_customer t
    UNION ALL SELECT 'dim_date', to_json(t) FROM dim_date t
    UNION ALL SELECT 'dim_currency', to_json(t) FROM dim_currency t
    UNION ALL SELECT 'dim_fin_inst', to_json(t) FROM dim_fin_inst t
    UNION ALL SELECT 'dim_branch', to_json(t) FROM dim_branch t
    UNION ALL SELECT 'dim_card_subtype', to_json(t) FROM dim_card_subtype t
    UNION ALL SELECT 'fact_transactions', to_json(t) FROM fact_transactions t
    UNION ALL SELECT 'fact_card_snapshot', to_json(t) FROM fact_card_snapshot t
    UNION ALL SELECT 'fact_loan_snapshot', to_json(t) FROM fact_loan_snapshot t
    UNION ALL SELECT 'fact_account_snapshot', to_json(t) FROM fact_account_snapshot t
)
SELECT table_name, column_name, record ->> column_name AS cell, count(*) AS row_count
FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM records)
GROUP BY ALL
