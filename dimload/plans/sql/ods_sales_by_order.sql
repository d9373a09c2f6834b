SELECT CustomerAccountNumber, OrderNumber, od_v AS OrderDate, sd_v AS ShipDate, EmployeeIdentifier,
       st_v AS SubTotal, tc_v AS TotalCost
FROM (SELECT *, row_number() OVER (
        PARTITION BY OrderNumber
        ORDER BY try_strptime(regexp_extract(file_name, '_([0-9]{8})(_[A-Za-z]+)?\.[A-Za-z]+$', 1), '%Y%m%d') DESC NULLS LAST,
                 file_name DESC, line_no DESC) AS rn
      FROM checked WHERE bad_col IS NULL)
WHERE rn = 1
