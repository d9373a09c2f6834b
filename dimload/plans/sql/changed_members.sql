WITH days AS (SELECT DISTINCT batch_date FROM employee_batches ORDER BY batch_date DESC LIMIT 2),
cur AS (SELECT DISTINCT EmployeeID, FirstName, LastName, Email, BirthDate, Salary, AddressLine, City, Country
        FROM employee_batches WHERE batch_date = (SELECT max(batch_date) FROM days)),
prev AS (SELECT * FROM employee_batches WHERE batch_date = (SELECT min(batch_date) FROM days))
SELECT * FROM cur c
WHERE (SELECT count(*) FROM days) = 2
  AND EXISTS (SELECT 1 FROM prev p WHERE p.EmployeeID = c.EmployeeID)
  AND NOT EXISTS (SELECT 1 FROM prev p WHERE p.EmployeeID = c.EmployeeID
      AND p.FirstName IS NOT DISTINCT FROM c.FirstName AND p.LastName IS NOT DISTINCT FROM c.LastName
      AND p.Email IS NOT DISTINCT FROM c.Email AND p.BirthDate IS NOT DISTINCT FROM c.BirthDate
      AND p.Salary IS NOT DISTINCT FROM c.Salary AND p.AddressLine IS NOT DISTINCT FROM c.AddressLine
      AND p.City IS NOT DISTINCT FROM c.City AND p.Country IS NOT DISTINCT FROM c.Country)
