WITH payments AS (
    SELECT customer_id, count(*) AS txn_count, sum(amount_vnd) AS txn_total_vnd
    FROM fx_convert
    JOIN linked_customers ON entity = 'transaction' AND entity_hk = transaction_hk
    GROUP BY ALL
), app_use AS (
    SELECT
        customer_id, sum(total_events)::BIGINT AS total_events,
        max(last_activity_date) AS last_activity_date
    FROM fact_activity_monthly
    GROUP BY ALL
)
SELECT
    customer_id, age,
    (DATE '2025-01-01' - client_create_date)::INT AS tenure_days,
    coalesce(avg_monthly_balance, 0) AS avg_monthly_balance,
    coalesce(closing_balance, 0) AS closing_balance,
    coalesce(exposure, 0) AS exposure,
    coalesce(card_count, 0) AS card_count,
    coalesce(blocked_count, 0) AS blocked_count,
    coalesce(txn_count, 0) AS txn_count,
    coalesce(txn_total_vnd, 0) AS txn_total_vnd,
    coalesce(total_events, 0) AS total_events,
    last_activity_date
FROM dim_customer
LEFT JOIN report_average_balance USING (customer_id)
LEFT JOIN report_loan_exposure USING (customer_id)
LEFT JOIN report_card_mix USING (customer_id)
LEFT JOIN payments USING (customer_id)
LEFT JOIN app_use USING (customer_id)
WHERE current_flag = 1 AND customer_id IS NOT NULL
