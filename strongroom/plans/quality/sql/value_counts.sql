WITH coded (table_name, column_name, column_value) AS (
    SELECT 'raw_customer', 'client_sex', client_sex FROM raw_customer
    UNION ALL SELECT 'sat_customer_details', 'client_sex', client_sex FROM sat_customer_details
    UNION ALL SELECT 'raw_card', 'status', status FROM raw_card
    UNION ALL SELECT 'sat_card_details', 'status', status FROM sat_card_details
    UNION ALL SELECT 'raw_deposit', 'account_type', account_type FROM raw_deposit
    UNION ALL SELECT 'raw_lending', 'loan_type', loan_type FROM raw_lending
    UNION ALL SELECT 'sat_loan_details', 'loan_amount_flag', loan_amount_flag FROM sat_loan_details
)
SELECT
    table_name, column_name, column_value, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS row_share
FROM coded
GROUP BY table_name, column_name, column_value
