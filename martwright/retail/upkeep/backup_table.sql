SELECT 'raw_orders_backup_20250101_000000' AS backup_name, * FROM raw_orders
