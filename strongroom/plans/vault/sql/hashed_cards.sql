SELECT
    upper(md5(upper(coalesce(card_id, '^^')))) AS card_hk,
    upper(md5(array_to_string([coalesce(v, '^^') FOR v IN [
        card_type, card_subtype, branch_code, issue_date::TEXT, upper(status)
    ]], '||'))) AS hash_diff,
    card_type, card_subtype, branch_code, branch_name, issue_date, upper(status) AS status,
    record_source, load_ts
FROM raw_card
