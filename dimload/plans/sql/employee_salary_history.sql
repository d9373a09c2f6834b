, marked AS (
  SELECT *, lag(StartDate) OVER w IS NOT NULL AND lag(Salary) OVER w IS DISTINCT FROM Salary AS raised
  FROM versions WINDOW w AS (PARTITION BY EmployeeID ORDER BY StartDate)
)
SELECT EmployeeID, count(*) AS versions, list(Salary ORDER BY StartDate)[1] AS first_salary,
       list(Salary ORDER BY StartDate DESC)[1] AS current_salary, count(*) FILTER (WHERE raised) AS salary_changes
FROM marked GROUP BY EmployeeID
