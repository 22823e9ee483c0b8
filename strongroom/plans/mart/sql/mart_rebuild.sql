SELECT
    'dim_customer' AS table_name, count(*) AS row_count,
    count(DISTINCT dim_customer_sk) AS distinct_keys, NULL::BIGINT AS rows_without_customer
FROM dim_customer
UNION ALL SELECT 'dim_date', count(*), count(DISTINCT date_id), NULL FROM dim_date
UNION ALL SELECT 'dim_currency', count(*), count(DISTINCT currency_sk), NULL FROM dim_currency
UNION ALL SELECT 'dim_fin_inst', count(*), count(DISTINCT fin_inst_sk), NULL FROM dim_fin_inst
UNION ALL SELECT 'dim_branch', count(*), count(DISTINCT branch_sk), NULL FROM dim_branch
UNION ALL
SELECT 'dim_card_subtype', count(*), count(DISTINCT card_subtype_sk), NULL FROM dim_card_subtype
UNION ALL
SELECT 'fact_transactions', count(*), count(DISTINCT fact_txn_sk), count(*) - count(customer_sk)
FROM fact_transactions
UNION ALL
SELECT 'fact_loan_snapshot', count(*), count(DISTINCT fact_loan_sk), count(*) - count(customer_sk)
FROM fact_loan_snapshot
UNION ALL
SELECT 'fact_card_snapshot', count(*), count(DISTINCT fact_card_sk), count(*) - count(customer_sk)
FROM fact_card_snapshot
UNION ALL
SELECT
    'fact_activity_monthly', count(*), count(DISTINCT fact_activity_monthly_sk),
    count(*) - count(customer_sk)
FROM fact_activity_monthly
UNION ALL
SELECT
    'fact_account_snapshot', count(*), count(DISTINCT fact_account_snapshot_sk),
    count(*) - count(customer_sk)
FROM fact_account_snapshot
