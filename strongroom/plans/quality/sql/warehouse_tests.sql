-- The tests on vault and mart. "detail" holds the accepted values, or a parent table and column.
WITH entities (entity, business_key) AS (
    VALUES ('customer', 'customer_number'), ('account', 'account_id'), ('card', 'card_id'),
        ('loan', 'loan_id'), ('transaction', 'txn_id'), ('activity', 'event_id')
), vault AS (
    SELECT
        *, entity || '_hk' AS hk, 'hub_' || entity AS hub, 'sat_' || entity || '_details' AS sat,
        'lnk_customer_' || nullif(entity, 'customer') AS link
    FROM entities
), listed (table_name, columns, kinds, severity, detail) AS (
    SELECT hub, [hk], ['not_null', 'unique'], 'error', []::TEXT[] FROM vault
    UNION ALL SELECT hub, [business_key], ['not_null'], 'error', [] FROM vault
    UNION ALL SELECT link, [link || '_hk'], ['not_null', 'unique'], 'error', [] FROM vault
    UNION ALL SELECT link, [hk], ['not_null', 'relationships'], 'error', [hub, hk] FROM vault
    UNION ALL SELECT link, ['customer_hk'], ['not_null', 'relationships'], 'error',
        ['hub_customer', 'customer_hk'] FROM vault
    UNION ALL SELECT sat, [hk], ['not_null', 'relationships'], 'error', [hub, hk] FROM vault
    UNION ALL SELECT sat, ['hash_diff'], ['not_null'], 'error', [] FROM vault
    UNION ALL SELECT t, c, ['not_null', 'unique'], 'error', [] FROM (VALUES
        ('dim_customer', ['dim_customer_sk']),
        ('dim_date', ['date_id', 'calendar_date']),
        ('dim_currency', ['currency_sk', 'currency_code']),
        ('dim_fin_inst', ['fin_inst_sk', 'fin_inst_id']),
        ('dim_branch', ['branch_sk', 'branch_code']),
        ('dim_card_subtype', ['card_subtype_sk', 'card_subtype']),
        ('fact_transactions', ['fact_txn_sk']),
        ('fact_card_snapshot', ['fact_card_sk']),
        ('fact_loan_snapshot', ['fact_loan_sk']),
        ('fact_account_snapshot', ['fact_account_snapshot_sk'])
    ) AS keys (t, c)
    UNION ALL SELECT t, c, ['not_null'], s, [] FROM (VALUES
        ('hub_customer', ['record_source'], 'error'),
        ('sat_customer_details', ['client_sex'], 'error'),
        ('dim_customer', ['customer_id', 'current_flag', 'valid_from', 'valid_to'], 'error'),
        ('fact_transactions', ['txn_id'], 'error'),
        ('fact_transactions', ['trans_amount', 'currency_sk'], 'warn'),
        ('fact_card_snapshot', ['card_id'], 'error'),
        ('fact_loan_snapshot', ['loan_id'], 'error'),
        ('fact_account_snapshot', ['account_id'], 'error')
    ) AS filled (t, c, s)
    UNION ALL SELECT t, c, ['accepted_values'], s, string_split(v, ' ') FROM (VALUES
        ('sat_customer_details', ['client_sex'], 'error', 'M F U'),
        ('sat_account_details', ['account_type'], 'error', 'CURRENT TERM_DEPOSIT'),
        ('sat_card_details', ['status'], 'error', 'ACTIVE EXPIRED BLOCKED'),
        ('sat_loan_details', ['loan_type'], 'error', 'MORTGAGE BUSINESS PERSONAL AUTO'),
        ('sat_loan_details', ['loan_amount_flag'], 'error', 'VALID NULL_SOURCE NEGATIVE'),
        ('sat_transaction_details', ['is_amount_suspect', 'is_lv_mismatch'], 'error', '0 1'),
        ('sat_activity_details', ['is_activity_name_null'], 'error', '0 1'),
        ('dim_customer', ['client_sex'], 'warn', 'M F U'),
        ('dim_customer', ['current_flag'], 'error', '0 1'),
        ('dim_currency', ['is_domestic'], 'error', '0 1'),
        ('fact_transactions', ['is_amount_suspect', 'is_lv_mismatch'], 'error', '0 1'),
        ('fact_card_snapshot', ['status'], 'error', 'ACTIVE EXPIRED BLOCKED'),
        ('fact_card_snapshot', ['is_active', 'is_blocked', 'is_expired'], 'error', '0 1'),
        ('fact_loan_snapshot', ['loan_type'], 'error', 'MORTGAGE BUSINESS PERSONAL AUTO'),
        ('fact_loan_snapshot', ['is_outstanding'], 'error', '0 1'),
        ('fact_account_snapshot', ['account_type'], 'error', 'CURRENT TERM_DEPOSIT'),
        ('fact_account_snapshot', ['is_balance_suspect', 'is_open'], 'error', '0 1')
    ) AS coded (t, c, s, v)
    UNION ALL SELECT t, [c], ['relationships'], 'warn', p FROM (VALUES
        ('fact_transactions', 'date_id', ['dim_date', 'date_id']),
        ('fact_transactions', 'currency_sk', ['dim_currency', 'currency_sk']),
        ('fact_transactions', 'fin_inst_sk', ['dim_fin_inst', 'fin_inst_sk']),
        ('fact_card_snapshot', 'branch_sk', ['dim_branch', 'branch_sk']),
        ('fact_card_snapshot', 'card_subtype_sk', ['dim_card_subtype', 'card_subtype_sk']),
        ('fact_loan_snapshot', 'branch_sk', ['dim_branch', 'branch_sk']),
        ('fact_account_snapshot', 'customer_sk', ['dim_customer', 'dim_customer_sk'])
    ) AS pointing (t, c, p)
)
SELECT table_name, column_name, unnest(kinds) AS test_kind, severity, detail
FROM (SELECT *, unnest(columns) AS column_name FROM listed WHERE table_name IS NOT NULL)
