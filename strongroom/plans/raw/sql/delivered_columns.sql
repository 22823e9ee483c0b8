-- The text columns of each extract.
SELECT source_system, table_name, unnest(columns) AS column_name
FROM (VALUES
    ('customerprofile', 'base_customer', [
        'customer_number', 'legal_id', 'client_sex', 'client_create_date', 'date_of_birth',
        'ib_register_date', 'eb_register_channel', 'sms', 'verify_method', 'staff_flag']),
    ('products', 'base_deposit', [
        'account_id', 'customer_number', 'snapshot_month', 'account_type', 'balance', 'open_date',
        'close_date']),
    ('products', 'base_card', [
        'card_id', 'customer_number', 'card_type', 'issue_date', 'status', 'card_subtype',
        'branch_code', 'branch_name']),
    ('products', 'base_lending', [
        'loan_id', 'customer_number', 'loan_amount', 'disbursement_date', 'payoff_date',
        'loan_type', 'branch_code', 'branch_name']),
    ('onlinebanking', 'base_activity', [
        'event_id', 'customer_number', 'activity_name', 'activity_timestamp']),
    ('onlinebanking', 'base_transaction', [
        'txn_id', 'customer_number', 'trans_lv1', 'trans_lv2', 'trans_amount', 'trans_timestamp',
        'currency', 'fin_inst_id', 'fin_inst_name'])
) AS extracts (source_system, table_name, columns)
