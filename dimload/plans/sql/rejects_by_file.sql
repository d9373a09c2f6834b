SELECT file_name, bad_col AS Error_Column, count(*) AS reject_count
FROM checked WHERE bad_col IS NOT NULL
GROUP BY 1, 2
