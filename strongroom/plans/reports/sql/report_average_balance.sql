WITH months AS (
    SELECT customer_id, snapshot_month, sum(balance) AS total
    FROM latest_balances
    JOIN linked_customers ON entity = 'account' AND entity_hk = account_hk
    WHERE balance IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    customer_id,
    count(*) AS month_count,
    avg(total) AS avg_monthly_balance,
    min(total) AS min_monthly_balance,
    max(snapshot_month) AS last_month,
    last(total ORDER BY snapshot_month) AS closing_balance
FROM months
GROUP BY ALL
