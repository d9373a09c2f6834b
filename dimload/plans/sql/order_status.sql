WITH lines AS (SELECT file_path, line_no, arg_min(record, arrived_at) AS record FROM landing_records GROUP BY ALL),
events AS (
  SELECT record ->> '$.order_number' AS order_number, record ->> '$.event_type' AS event_type, record ->> '$.account' AS account,
    CASE WHEN regexp_matches(record ->> '$.event_time', '^\d{4}-\d\d-\d\dT\d\d:\d\d') THEN try_cast(record ->> '$.event_time' AS TIMESTAMP) END AS t
  FROM lines WHERE json_valid(record)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY t DESC, event_type DESC NULLS LAST, account DESC NULLS LAST) AS k
  FROM events WHERE order_number IS NOT NULL AND t IS NOT NULL)
SELECT order_number, max(event_type) FILTER (WHERE k = 1), max(account) FILTER (WHERE k = 1), min(t), max(t), count(*) FROM ranked GROUP BY order_number
