SELECT OrderNumber, CustomerAccountNumber, SubTotal, file_name, line_no FROM sales_feed
