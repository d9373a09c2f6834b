SELECT * FROM employee_rejects
