WITH checked (table_name, load_ts, fired) AS (
    SELECT 'sat_customer_details', load_ts, MAP {
        'sex_unknown': client_sex = 'U', 'birth_date_null': date_of_birth IS NULL
    } FROM sat_customer_details
    UNION ALL SELECT 'sat_account_details', load_ts, MAP {
        'is_balance_suspect': is_balance_suspect = 1
    } FROM sat_account_details
    UNION ALL SELECT 'sat_card_details', load_ts, MAP {
        'status_unexpected': coalesce(status NOT IN ('ACTIVE', 'EXPIRED', 'BLOCKED'), true)
    } FROM sat_card_details
    UNION ALL SELECT 'sat_loan_details', load_ts, MAP {
        'amount_null_source': loan_amount_flag = 'NULL_SOURCE',
        'amount_negative': loan_amount_flag = 'NEGATIVE',
        'is_disbursement_date_suspect': is_disbursement_date_suspect = 1
    } FROM sat_loan_details
    UNION ALL SELECT 'sat_transaction_details', load_ts, MAP {
        'is_amount_suspect': is_amount_suspect = 1,
        'is_timestamp_null': is_timestamp_null = 1,
        'is_lv_mismatch': is_lv_mismatch = 1
    } FROM sat_transaction_details
    UNION ALL SELECT 'sat_activity_details', load_ts, MAP {
        'is_activity_name_null': is_activity_name_null = 1,
        'is_timestamp_null': is_timestamp_null = 1,
        'is_timestamp_unparseable': is_timestamp_unparseable = 1
    } FROM sat_activity_details
)
SELECT
    table_name, rule_name, load_ts,
    count(*) AS rows_checked,
    count(*) FILTER (fired[rule_name]) AS rows_flagged,
    rows_flagged / rows_checked AS flagged_share
FROM (SELECT *, unnest(map_keys(fired)) AS rule_name FROM checked)
GROUP BY table_name, rule_name, load_ts
