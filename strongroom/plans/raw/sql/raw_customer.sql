SELECT
    left(customer_number, 50) AS customer_number,
    left(legal_id, 50) AS legal_id,
    left(client_sex, 10) AS client_sex,
    client_create_date_time::DATE AS client_create_date,
    left(date_of_birth, 20) AS date_of_birth,
    ib_register_date_time::DATE AS ib_register_date,
    left(eb_register_channel, 50) AS eb_register_channel,
    left(sms, 10) AS sms,
    left(verify_method, 50) AS verify_method,
    left(staff_flag, 10) AS staff_flag,
    record_source,
    load_ts
FROM typed_rows
WHERE table_name = 'base_customer'
