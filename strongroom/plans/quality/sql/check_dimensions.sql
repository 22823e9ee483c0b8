SELECT * FROM warehouse_test_results WHERE starts_with(table_name, 'dim_')
