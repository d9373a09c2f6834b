SELECT *,
  CASE WHEN ends_with(file_name, '_corrections.csv') THEN 'correction'
       WHEN (CASE WHEN regexp_full_match(OrderDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(OrderDate, '%d/%m/%Y') AS DATE) END)
            < CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})(_[A-Za-z]+)?\.[A-Za-z]+$', 1), '%Y%m%d') AS DATE) - INTERVAL 2 DAY
       THEN 'late' ELSE 'regular' END AS output_name
FROM sales_feed
