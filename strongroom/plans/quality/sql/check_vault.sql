SELECT * FROM warehouse_test_results WHERE left(table_name, 3) IN ('hub', 'lnk', 'sat')
