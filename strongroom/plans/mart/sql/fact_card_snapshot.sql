WITH latest AS (
    SELECT DISTINCT ON (card_hk) * FROM sat_card_details ORDER BY load_ts DESC, hash_diff
)
SELECT
    upper(md5(upper(coalesce(business_key, '^^')))) AS fact_card_sk,
    business_key AS card_id, customer_sk, customer_id,
    upper(md5(upper(branch_code))) AS branch_sk,
    upper(md5(upper(card_subtype))) AS card_subtype_sk,
    card_type, issue_date, status,
    coalesce(status = 'ACTIVE', false)::INT AS is_active,
    coalesce(status = 'BLOCKED', false)::INT AS is_blocked,
    coalesce(status = 'EXPIRED', false)::INT AS is_expired,
    (DATE '2025-01-01' - issue_date)::INT AS days_since_issue
FROM latest
JOIN linked_customers ON entity = 'card' AND entity_hk = card_hk
