WITH cleaned AS (
    SELECT r.* REPLACE (
        CASE
            WHEN client_sex IN ('M', 'Male', 'male', '1') THEN 'M'
            WHEN client_sex IN ('F', 'Female', 'female', '2') THEN 'F'
            ELSE 'U'
        END AS client_sex,
        b.date_of_birth AS date_of_birth
    )
    FROM raw_customer r
    LEFT JOIN birth_date_parse b ON b.raw_text = r.date_of_birth
)
SELECT
    upper(md5(upper(coalesce(customer_number, '^^')))) AS customer_hk,
    upper(md5(array_to_string([coalesce(v, '^^') FOR v IN [
        client_sex, date_of_birth::TEXT, legal_id, client_create_date::TEXT,
        ib_register_date::TEXT, eb_register_channel, sms, verify_method, staff_flag
    ]], '||'))) AS hash_diff,
    client_sex, date_of_birth, legal_id, client_create_date, ib_register_date,
    eb_register_channel, sms, verify_method, staff_flag, record_source, load_ts
FROM cleaned
