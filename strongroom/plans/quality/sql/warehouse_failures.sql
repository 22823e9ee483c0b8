-- The values that break a test on vault or mart.
SELECT t.table_name, t.column_name, test_kind, severity, v.cell AS failing_value, v.row_count
FROM warehouse_tests t
JOIN warehouse_values v ON v.table_name = t.table_name AND v.column_name = t.column_name
LEFT JOIN warehouse_values parent
    ON parent.table_name = detail[1] AND parent.column_name = detail[2] AND parent.cell = v.cell
WHERE CASE test_kind
    WHEN 'not_null' THEN v.cell IS NULL
    WHEN 'unique' THEN v.cell IS NOT NULL AND v.row_count > 1
    WHEN 'accepted_values' THEN NOT list_contains(detail, v.cell)
    WHEN 'relationships' THEN v.cell IS NOT NULL AND parent.cell IS NULL
END
