-- Type 2 employee versions (compared with the previous present row of the key), without surrogate keys.
, emp_dedup AS (SELECT DISTINCT * FROM employee_batches),
emp_resolved AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY EmployeeID, batch_date ORDER BY extracted_at DESC) AS rn FROM emp_dedup)
  WHERE rn = 1
), emp_marked AS (
  SELECT *,
    row_number() OVER w = 1
    OR lag(FirstName) OVER w IS DISTINCT FROM FirstName OR lag(LastName) OVER w IS DISTINCT FROM LastName
    OR lag(Email) OVER w IS DISTINCT FROM Email OR lag(BirthDate) OVER w IS DISTINCT FROM BirthDate
    OR lag(Salary) OVER w IS DISTINCT FROM Salary OR lag(AddressLine) OVER w IS DISTINCT FROM AddressLine
    OR lag(City) OVER w IS DISTINCT FROM City OR lag(Country) OVER w IS DISTINCT FROM Country AS starts
  FROM emp_resolved WINDOW w AS (PARTITION BY EmployeeID ORDER BY batch_date)
), versions AS (
  SELECT EmployeeID, FirstName, LastName, Email, BirthDate, Salary, AddressLine, City, Country,
         batch_date AS StartDate,
         CAST(lead(batch_date) OVER (PARTITION BY EmployeeID ORDER BY batch_date) - INTERVAL 1 DAY AS DATE) AS EndDate
  FROM emp_marked WHERE starts
)
