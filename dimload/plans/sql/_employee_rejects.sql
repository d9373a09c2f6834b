, employee_rejects AS (
  SELECT TIMESTAMP '2025-01-01 00:00:00' AS Error_Date, 'ODS - Employees' AS Error_Package,
         'DFT - Load ODS Employees' AS Error_Task, bad_col AS Error_Column,
         CASE bad_col WHEN 'BirthDate' THEN 'The value ' || bd_raw || ' is not a correct date'
                      ELSE 'The value ' || sal_raw || ' is not a valid integer' END AS Error_Message
  FROM emp_tagged WHERE bad_col IS NOT NULL
), sales_rejects AS (
  SELECT TIMESTAMP '2025-01-01 00:00:00' AS Error_Date, 'ODS - Sales' AS Error_Package, 'DFT - Load Sales' AS Error_Task,
         bad_col AS Error_Column,
         'The value ' || CASE bad_col WHEN 'OrderDate' THEN OrderDate WHEN 'ShipDate' THEN ShipDate
                                      WHEN 'SubTotal' THEN SubTotal ELSE TotalCost END
         || CASE WHEN bad_col IN ('OrderDate', 'ShipDate') THEN ' is not a correct date format' ELSE ' is not a valid number' END
         AS Error_Message
  FROM checked WHERE bad_col IS NOT NULL
)
