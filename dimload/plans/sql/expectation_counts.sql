SELECT 'customer_batches' AS table_name, 'extracted_at_is_timestamp' AS rule, count(extracted_at) AS passed,
       count(*) - count(extracted_at) AS failed FROM customer_batches
UNION ALL SELECT 'employee_batches', 'EmployeeID_not_null', count(EmployeeID), count(*) - count(EmployeeID) FROM employee_batches
UNION ALL SELECT 'employee_batches', 'Salary_is_integer', count(Salary), count(*) - count(Salary) FROM employee_batches
UNION ALL SELECT 'employee_batches', 'extracted_at_is_timestamp', count(extracted_at), count(*) - count(extracted_at) FROM employee_batches
