SELECT
    left(card_id, 50) AS card_id,
    left(customer_number, 50) AS customer_number,
    left(card_type, 20) AS card_type,
    issue_date_time::DATE AS issue_date,
    left(status, 20) AS status,
    left(card_subtype, 50) AS card_subtype,
    left(branch_code, 20) AS branch_code,
    left(branch_name, 200) AS branch_name,
    record_source,
    load_ts
FROM typed_rows
WHERE table_name = 'base_card'
