SELECT EmployeeID, FirstName, LastName, AddressLine, City, CountryCode, BirthDate, Salary,
  CASE WHEN length(EmployeeID) > 10 THEN 'EmployeeID' WHEN length(FirstName) > 50 THEN 'FirstName'
       WHEN length(LastName) > 50 THEN 'LastName' WHEN length(AddressLine) > 50 THEN 'AddressLine'
       WHEN length(City) > 50 THEN 'City' WHEN length(CountryCode) > 2 THEN 'CountryCode' END AS overflow_column
FROM employee_sheet WHERE sheet_name = 'Employees$'
