SELECT * FROM warehouse_failures WHERE left(table_name, 3) IN ('hub', 'lnk', 'sat')
