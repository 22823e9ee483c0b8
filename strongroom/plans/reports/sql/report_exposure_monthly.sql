WITH month_ends AS (
    SELECT last_day(unnest(range(DATE '2015-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)))
        AS month_end
)
SELECT
    month_end, loan_type, year(disbursement_date)::INT AS vintage_year,
    count(*) AS loan_count,
    coalesce(sum(loan_amount), 0) AS exposure
FROM (SELECT DISTINCT * EXCLUDE (customer_id, customer_sk) FROM fact_loan_snapshot)
JOIN month_ends ON disbursement_date <= month_end AND coalesce(payoff_date > month_end, true)
GROUP BY ALL
