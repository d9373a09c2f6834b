SELECT CustomerAccountNumber, OrderNumber, od_v AS OrderDate, sd_v AS ShipDate, EmployeeIdentifier,
       st_v AS SubTotal, tc_v AS TotalCost, DATE '2025-01-01' AS load_date, TIMESTAMP '2025-01-01 00:00:00' AS last_updated
FROM checked WHERE bad_col IS NULL
