SELECT
    left(account_id, 50) AS account_id,
    left(customer_number, 50) AS customer_number,
    snapshot_month_time::DATE AS snapshot_month,
    account_type,
    balance_value AS balance,
    open_date_time::DATE AS open_date,
    close_date_time::DATE AS close_date,
    record_source,
    load_ts
FROM typed_rows
WHERE table_name = 'base_deposit'
