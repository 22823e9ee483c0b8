SELECT
    table_name, column_name, test_kind, severity,
    if(
        test_kind IN ('not_null', 'relationships'), coalesce(sum(row_count), 0), count(row_count)
    )::BIGINT AS failures,
    if(failures = 0, 'pass', severity) AS status
FROM warehouse_tests
LEFT JOIN warehouse_failures USING (table_name, column_name, test_kind, severity)
GROUP BY table_name, column_name, test_kind, severity
