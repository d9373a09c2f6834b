, orders AS (SELECT CustomerAccountNumber, EmployeeIdentifier, CAST(od_v AS DATE) AS d FROM checked WHERE bad_col IS NULL),
flags AS (
  SELECT NOT EXISTS (SELECT 1 FROM customer_batches c WHERE c.CustomerAccountNumber = o.CustomerAccountNumber) AS no_customer,
         NOT EXISTS (SELECT 1 FROM versions v WHERE o.EmployeeIdentifier = v.EmployeeID AND v.StartDate <= o.d
                     AND (v.EndDate IS NULL OR o.d <= v.EndDate)) AS no_employee
  FROM orders o
)
SELECT 'customer' AS dimension, count(*) FILTER (WHERE no_customer) AS unknown_count, count(*) AS fact_rows FROM flags
UNION ALL SELECT 'employee', count(*) FILTER (WHERE no_employee), count(*) FROM flags
