SELECT CustomerAccountNumber, count(*) AS order_count, CAST(sum(tc_v) AS DECIMAL(20,4)) AS revenue,
       min(od_v) AS first_order, max(od_v) AS last_order
FROM checked WHERE bad_col IS NULL
GROUP BY CustomerAccountNumber
