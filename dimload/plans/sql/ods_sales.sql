SELECT CustomerAccountNumber, OrderNumber, od_v AS OrderDate, sd_v AS ShipDate, EmployeeIdentifier,
       st_v AS SubTotal, tc_v AS TotalCost
FROM checked WHERE bad_col IS NULL
