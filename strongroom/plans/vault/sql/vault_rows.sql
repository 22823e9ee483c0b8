-- The table and the load of every row in the vault.
SELECT 'hub_' || entity AS table_name, load_ts FROM vault_hubs
UNION ALL SELECT 'lnk_customer_' || entity, load_ts FROM vault_links
UNION ALL SELECT 'sat_customer_details', load_ts FROM sat_customer_details
UNION ALL SELECT 'sat_account_details', load_ts FROM sat_account_details
UNION ALL SELECT 'sat_card_details', load_ts FROM sat_card_details
UNION ALL SELECT 'sat_loan_details', load_ts FROM sat_loan_details
UNION ALL SELECT 'sat_transaction_details', load_ts FROM sat_transaction_details
UNION ALL SELECT 'sat_activity_details', load_ts FROM sat_activity_details
