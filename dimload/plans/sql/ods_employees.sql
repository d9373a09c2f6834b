SELECT EmployeeID, FirstName, LastName, Email, bd_v AS BirthDate, sal_v AS Salary, AddressLine, City, Country
FROM emp_tagged WHERE bad_col IS NULL
