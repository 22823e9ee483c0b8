WITH borrowers AS (
    SELECT
        customer_id,
        count(*) AS loan_count,
        count(*) FILTER (is_outstanding = 1) AS outstanding_count,
        count(*) FILTER (is_outstanding = 1 AND loan_amount IS NULL) AS unpriced_count,
        coalesce(sum(loan_amount) FILTER (is_outstanding = 1), 0) AS exposure
    FROM fact_loan_snapshot
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    rank() OVER (ORDER BY exposure DESC) AS exposure_rank,
    (sum(exposure) OVER (ORDER BY exposure DESC))::DOUBLE
        / nullif(sum(exposure) OVER (), 0)::DOUBLE AS cumulative_share
FROM borrowers
