SELECT file_name, count(*) AS distinct_lines, sum(copies) - count(*) AS extra_copies
FROM (SELECT file_name, line_no, count(*) AS copies FROM sales_feed GROUP BY file_name, line_no)
GROUP BY file_name HAVING sum(copies) - count(*) > 0
