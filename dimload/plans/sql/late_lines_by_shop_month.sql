WITH routed AS (
  SELECT file_name,
    CASE WHEN ends_with(file_name, '_corrections.csv') THEN 'correction'
         WHEN (CASE WHEN regexp_full_match(OrderDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(OrderDate, '%d/%m/%Y') AS DATE) END)
              < CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})(_[A-Za-z]+)?\.[A-Za-z]+$', 1), '%Y%m%d') AS DATE) - INTERVAL 2 DAY
         THEN 'late' ELSE 'regular' END AS output_name
  FROM sales_feed
), counted AS (
  SELECT regexp_extract(file_name, '_(s[0-9]+)_', 1) AS shop,
         CAST(date_trunc('month', CAST(try_strptime(regexp_extract(file_name, '_([0-9]{8})(_[A-Za-z]+)?\.[A-Za-z]+$', 1), '%Y%m%d') AS DATE)) AS DATE) AS file_month,
         count(*) AS lines, count(*) FILTER (WHERE output_name = 'correction') AS correction_lines,
         count(*) FILTER (WHERE output_name = 'late') AS late_lines
  FROM routed GROUP BY 1, 2
)
SELECT *, CASE WHEN lines > correction_lines THEN CAST(late_lines AS DOUBLE) / (lines - correction_lines) END AS late_share
FROM counted
