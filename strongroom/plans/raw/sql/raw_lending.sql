SELECT
    left(loan_id, 50) AS loan_id,
    left(customer_number, 50) AS customer_number,
    loan_amount_value AS loan_amount,
    disbursement_date_time::DATE AS disbursement_date,
    payoff_date_time::DATE AS payoff_date,
    left(loan_type, 50) AS loan_type,
    left(branch_code, 20) AS branch_code,
    left(branch_name, 200) AS branch_name,
    record_source,
    load_ts
FROM typed_rows
WHERE table_name = 'base_lending'
