SELECT EmployeeID, FirstName, LastName, Email, BirthDate, Salary, AddressLine, City, Country, StartDate
FROM versions WHERE StartDate <= DATE '2022-06-30' AND (EndDate IS NULL OR EndDate >= DATE '2022-06-30')
