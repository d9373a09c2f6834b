SELECT OrderNumber AS order_number, CustomerAccountNumber AS account,
       CASE WHEN regexp_full_match(OrderDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(OrderDate, '%d/%m/%Y') END AS order_date,
       CASE WHEN regexp_full_match(replace(SubTotal, ',', '.'), '-?[0-9]{1,6}(\.[0-9]+)?') THEN TRY_CAST(replace(SubTotal, ',', '.') AS DECIMAL(10,4)) END AS sub_total,
       file_name, TIMESTAMP '2025-01-01 00:00:00' AS _processed_time
FROM sales_feed
