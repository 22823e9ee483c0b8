SELECT
    layer, test_kind, severity,
    count(*) AS test_count,
    count(*) FILTER (failures > 0) AS failed_tests,
    sum(failures)::BIGINT AS failures,
    if(failed_tests = 0, 'pass', severity) AS status
FROM (
    SELECT 'source' AS layer, * FROM check_sources
    UNION ALL SELECT 'curated', * FROM check_vault
    UNION ALL SELECT 'mart', * FROM check_dimensions
    UNION ALL SELECT 'mart', * FROM check_facts
)
GROUP BY layer, test_kind, severity
