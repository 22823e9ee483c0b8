SELECT
    customer_id,
    count(*) AS card_count,
    count(*) FILTER (card_type = 'CREDIT') AS credit_count,
    count(*) FILTER (card_type = 'DEBIT') AS debit_count,
    count(*) FILTER (is_active = 1) AS active_count,
    count(*) FILTER (is_blocked = 1) AS blocked_count,
    count(*) FILTER (is_expired = 1) AS expired_count,
    card_count - active_count - blocked_count - expired_count AS other_status_count,
    min(issue_date) AS first_issue_date
FROM fact_card_snapshot
WHERE customer_id IS NOT NULL
GROUP BY customer_id
