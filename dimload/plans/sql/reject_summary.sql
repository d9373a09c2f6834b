SELECT Error_Package, Error_Column, count(*) AS reject_count, count(DISTINCT Error_Message) AS distinct_values
FROM (SELECT * FROM employee_rejects UNION ALL SELECT * FROM sales_rejects)
GROUP BY 1, 2
