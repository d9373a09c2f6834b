SELECT 'dim_customer' AS table_name, (SELECT count(DISTINCT CustomerAccountNumber) FROM customer_batches) AS row_count
UNION ALL SELECT 'dim_employee_scd2', (SELECT count(*) FROM versions)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM checked WHERE bad_col IS NULL)
