WITH cleaned AS (
    SELECT
        * REPLACE (
            CASE WHEN loan_amount >= 0 THEN loan_amount END AS loan_amount,
            CASE WHEN disbursement_date <= '2025-01-01' THEN disbursement_date END
                AS disbursement_date
        ),
        CASE
            WHEN loan_amount IS NULL THEN 'NULL_SOURCE'
            WHEN loan_amount < 0 THEN 'NEGATIVE'
            ELSE 'VALID'
        END AS loan_amount_flag,
        coalesce(disbursement_date > '2025-01-01', false)::INT AS is_disbursement_date_suspect
    FROM raw_lending
)
SELECT
    upper(md5(upper(coalesce(loan_id, '^^')))) AS loan_hk,
    upper(md5(array_to_string([coalesce(v, '^^') FOR v IN [
        loan_type, branch_code, loan_amount::TEXT, disbursement_date::TEXT, payoff_date::TEXT
    ]], '||'))) AS hash_diff,
    loan_type, branch_code, branch_name, loan_amount, loan_amount_flag, disbursement_date,
    is_disbursement_date_suspect, payoff_date, record_source, load_ts
FROM cleaned
