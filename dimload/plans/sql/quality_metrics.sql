SELECT 'sales_feed' AS table_name, (SELECT count(*) FROM sales_feed) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_feed)) AS distinct_count, TIMESTAMP '2025-01-01 00:00:00' AS measurement_time
UNION ALL SELECT 'geography_feed' AS table_name, (SELECT count(*) FROM geography_feed) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM geography_feed)) AS distinct_count, TIMESTAMP '2025-01-01 00:00:00' AS measurement_time
UNION ALL SELECT 'employee_sheet' AS table_name, (SELECT count(*) FROM employee_sheet) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM employee_sheet)) AS distinct_count, TIMESTAMP '2025-01-01 00:00:00' AS measurement_time
UNION ALL SELECT 'customer_batches' AS table_name, (SELECT count(*) FROM customer_batches) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_batches)) AS distinct_count, TIMESTAMP '2025-01-01 00:00:00' AS measurement_time
UNION ALL SELECT 'employee_batches' AS table_name, (SELECT count(*) FROM employee_batches) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM employee_batches)) AS distinct_count, TIMESTAMP '2025-01-01 00:00:00' AS measurement_time
UNION ALL SELECT 'column_mappings' AS table_name, (SELECT count(*) FROM column_mappings) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM column_mappings)) AS distinct_count, TIMESTAMP '2025-01-01 00:00:00' AS measurement_time
UNION ALL SELECT 'landing_records' AS table_name, (SELECT count(*) FROM landing_records) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM landing_records)) AS distinct_count, TIMESTAMP '2025-01-01 00:00:00' AS measurement_time
