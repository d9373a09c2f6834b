SELECT * FROM sales_feed ORDER BY OrderNumber NULLS FIRST, file_name, line_no
