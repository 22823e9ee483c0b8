WITH latest AS (
    SELECT DISTINCT ON (loan_hk) * FROM sat_loan_details
    ORDER BY load_ts DESC, hash_diff, loan_amount_flag, is_disbursement_date_suspect
)
SELECT
    upper(md5(upper(coalesce(business_key, '^^')))) AS fact_loan_sk,
    business_key AS loan_id, customer_sk, customer_id,
    upper(md5(upper(branch_code))) AS branch_sk,
    loan_type, loan_amount, loan_amount_flag, disbursement_date, is_disbursement_date_suspect,
    payoff_date,
    (payoff_date IS NULL)::INT AS is_outstanding,
    (payoff_date - disbursement_date)::INT AS days_to_payoff,
    if(payoff_date IS NULL, DATE '2025-01-01' - disbursement_date, NULL)::INT AS days_outstanding
FROM latest
JOIN linked_customers ON entity = 'loan' AND entity_hk = loan_hk
WHERE loan_amount_flag <> 'NEGATIVE'
