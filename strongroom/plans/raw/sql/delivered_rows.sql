-- The rows of all six extracts in one table, as they were delivered.
SELECT 'customerprofile' AS source_system, 'base_customer' AS table_name, * FROM base_customer
UNION ALL BY NAME
SELECT 'products' AS source_system, 'base_deposit' AS table_name, * FROM base_deposit
UNION ALL BY NAME
SELECT 'products' AS source_system, 'base_card' AS table_name, * FROM base_card
UNION ALL BY NAME
SELECT 'products' AS source_system, 'base_lending' AS table_name, * FROM base_lending
UNION ALL BY NAME
SELECT 'onlinebanking' AS source_system, 'base_activity' AS table_name, * FROM base_activity
UNION ALL BY NAME
SELECT 'onlinebanking' AS source_system, 'base_transaction' AS table_name, * FROM base_transaction
