SELECT CAST(NULL AS BIGINT) AS EmployeeKey, EmployeeID, FirstName, LastName, Email, BirthDate, Salary, AddressLine, City, Country
FROM employee_batches
