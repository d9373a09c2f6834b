WITH b AS (SELECT min(batch_date) AS lo, max(batch_date) AS hi FROM employee_batches),
t AS (SELECT * FROM employee_batches WHERE batch_date = (SELECT lo FROM b)),
ch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY EmployeeID ORDER BY extracted_at DESC) AS rn
                      FROM (SELECT DISTINCT * FROM employee_batches WHERE batch_date = (SELECT hi FROM b))) WHERE rn = 1)
SELECT t.batch_date, t.EmployeeID, t.FirstName, t.LastName, t.Email, t.BirthDate,
       CASE WHEN t.Salary < ch.Salary THEN ch.Salary ELSE t.Salary END AS Salary,
       CASE WHEN t.Salary < ch.Salary THEN ch.AddressLine ELSE t.AddressLine END AS AddressLine,
       CASE WHEN t.Salary < ch.Salary THEN ch.City ELSE t.City END AS City,
       t.Country, t.extracted_at
FROM t LEFT JOIN ch ON t.EmployeeID = ch.EmployeeID
