SELECT * FROM employee_rejects UNION ALL SELECT * FROM sales_rejects
