WITH raw_rows AS (
    SELECT 'raw_customer' AS table_name, * FROM raw_customer
    UNION ALL BY NAME SELECT 'raw_deposit' AS table_name, * FROM raw_deposit
    UNION ALL BY NAME SELECT 'raw_card' AS table_name, * FROM raw_card
    UNION ALL BY NAME SELECT 'raw_lending' AS table_name, * FROM raw_lending
    UNION ALL BY NAME SELECT 'raw_activity' AS table_name, * FROM raw_activity
    UNION ALL BY NAME SELECT 'raw_transaction' AS table_name, * FROM raw_transaction
), cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::TEXT AS "\0" FROM raw_rows) UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, record_source, load_ts)))
    )
), typed AS (
    SELECT
        *,
        column_name IN ('balance', 'loan_amount', 'trans_amount') AS is_amount,
        suffix(column_name, '_date') OR column_name = 'snapshot_month' AS is_date,
        if(is_amount, cell, NULL)::DECIMAL(18, 2) AS amount
    FROM (
        SELECT replace(table_name, 'base', 'raw') AS table_name, column_name FROM delivered_columns
    )
    LEFT JOIN cells USING (table_name, column_name)
)
SELECT
    table_name, column_name,
    count(load_ts) AS row_count,
    count(load_ts) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    if(is_amount, min(amount)::TEXT, min(cell)) AS min_value,
    if(is_amount, max(amount)::TEXT, max(cell)) AS max_value,
    if(is_amount, count(*) FILTER (amount < 0), NULL) AS negative_count,
    if(is_amount, count(*) FILTER (amount = 0), NULL) AS zero_count,
    if(is_date, count(*) FILTER (cell > '2025-01-01'), NULL) AS future_count
FROM typed
GROUP BY table_name, column_name, is_amount, is_date
