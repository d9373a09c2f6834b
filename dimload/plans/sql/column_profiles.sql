SELECT 'sales_feed' AS table_name, 'line_no' AS column_name, count(line_no) AS count, avg(line_no) AS mean,
       stddev_samp(line_no) AS stddev, min(line_no) AS min, max(line_no) AS max FROM sales_feed
UNION ALL SELECT 'employee_sheet', 'row_no', count(row_no), avg(row_no), stddev_samp(row_no), min(row_no), max(row_no) FROM employee_sheet
UNION ALL SELECT 'employee_batches', 'Salary', count(Salary), avg(Salary), stddev_samp(Salary), min(Salary), max(Salary) FROM employee_batches
UNION ALL SELECT 'column_mappings', 'mapping_id', count(mapping_id), avg(mapping_id), stddev_samp(mapping_id), min(mapping_id), max(mapping_id) FROM column_mappings
UNION ALL SELECT 'landing_records', 'line_no', count(line_no), avg(line_no), stddev_samp(line_no), min(line_no), max(line_no) FROM landing_records
