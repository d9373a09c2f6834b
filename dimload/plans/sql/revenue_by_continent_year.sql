, continent AS (
  SELECT CustomerAccountNumber, min(Continent) AS Continent FROM customers GROUP BY CustomerAccountNumber
)
SELECT k.Continent, CAST(year(o.OrderDate) AS INTEGER) AS order_year, count(*) AS order_count,
       CAST(sum(o.TotalCost) AS DECIMAL(20,4)) AS revenue
FROM (SELECT CustomerAccountNumber, od_v AS OrderDate, tc_v AS TotalCost FROM checked WHERE bad_col IS NULL) o
LEFT JOIN continent k ON o.CustomerAccountNumber IS NOT DISTINCT FROM k.CustomerAccountNumber
GROUP BY 1, 2
