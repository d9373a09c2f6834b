SELECT * FROM sales_feed ORDER BY file_name, line_no
