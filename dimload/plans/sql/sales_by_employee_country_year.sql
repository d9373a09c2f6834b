, orders AS (SELECT EmployeeIdentifier, CAST(od_v AS DATE) AS d, tc_v FROM checked WHERE bad_col IS NULL)
SELECT CASE WHEN v.EmployeeID IS NULL THEN 'Unknown' ELSE v.Country END AS Country, CAST(year(o.d) AS INTEGER) AS order_year,
       count(*) AS order_count, CAST(sum(o.tc_v) AS DECIMAL(20,4)) AS revenue
FROM orders o LEFT JOIN versions v
  ON o.EmployeeIdentifier = v.EmployeeID AND v.StartDate <= o.d AND (v.EndDate IS NULL OR o.d <= v.EndDate)
GROUP BY 1, 2
