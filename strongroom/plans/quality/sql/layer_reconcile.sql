WITH layered (entity, layer, id, amount) AS (
    SELECT 'account', 'raw', account_id, balance FROM raw_deposit
    UNION ALL SELECT 'card', 'raw', card_id, NULL FROM raw_card
    UNION ALL SELECT 'loan', 'raw', loan_id, loan_amount FROM raw_lending
    UNION ALL SELECT 'transaction', 'raw', txn_id, trans_amount FROM raw_transaction
    UNION ALL SELECT entity, 'hub', hub_hk, NULL FROM vault_hubs
    UNION ALL SELECT entity, 'link', entity_hk, NULL FROM vault_links
    UNION ALL SELECT 'account', 'satellite', account_hk, balance FROM sat_account_details
    UNION ALL SELECT 'card', 'satellite', card_hk, NULL FROM sat_card_details
    UNION ALL SELECT 'loan', 'satellite', loan_hk, loan_amount FROM sat_loan_details
    UNION ALL
    SELECT 'transaction', 'satellite', transaction_hk, trans_amount FROM sat_transaction_details
    UNION ALL SELECT 'account', 'fact', account_id, balance FROM fact_account_snapshot
    UNION ALL SELECT 'card', 'fact', card_id, NULL FROM fact_card_snapshot
    UNION ALL SELECT 'loan', 'fact', loan_id, loan_amount FROM fact_loan_snapshot
    UNION ALL SELECT 'transaction', 'fact', txn_id, trans_amount FROM fact_transactions
), listed AS (
    SELECT *, unnest(['raw', 'hub', 'link', 'satellite', 'fact']) AS layer
    FROM (SELECT unnest(['account', 'card', 'loan', 'transaction']) AS entity)
)
SELECT
    entity, layer,
    count(key) AS row_count,
    count(DISTINCT key) AS key_count,
    if(has_amount, coalesce(sum(amount), 0), NULL) AS control_total,
    if(has_amount, count(*) FILTER (amount < 0), NULL) AS negative_count
FROM (SELECT *, entity <> 'card' AND layer NOT IN ('hub', 'link') AS has_amount FROM listed)
LEFT JOIN (SELECT *, upper(coalesce(id, '^^')) AS key FROM layered) USING (entity, layer)
GROUP BY entity, layer, has_amount
