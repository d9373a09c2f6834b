SELECT CAST(batch_date AS TIMESTAMP) AS batch_date, EmployeeID, FirstName, LastName, Email,
       CAST(BirthDate AS TIMESTAMP) AS BirthDate, CAST(Salary AS DECIMAL(19,4)) AS Salary, AddressLine, City, Country,
       extracted_at
FROM employee_batches
