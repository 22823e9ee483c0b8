SELECT
    branch_sk, loan_type, branch_code,
    count(*) AS loan_count,
    count(*) FILTER (is_outstanding = 1) AS outstanding_count,
    count(*) FILTER (is_outstanding = 0) AS paid_off_count,
    coalesce(sum(loan_amount) FILTER (is_outstanding = 1), 0) AS outstanding_amount,
    coalesce(sum(loan_amount) FILTER (is_outstanding = 0), 0) AS paid_off_amount,
    avg(days_to_payoff) AS avg_days_to_payoff
FROM (SELECT DISTINCT * EXCLUDE (customer_id, customer_sk) FROM fact_loan_snapshot)
LEFT JOIN (SELECT DISTINCT branch_sk, upper(branch_code) AS branch_code FROM dim_branch)
    USING (branch_sk)
GROUP BY ALL
