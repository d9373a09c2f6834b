SELECT coalesce(EmployeeID, '') AS EmployeeID, coalesce(FirstName, '') AS FirstName, coalesce(LastName, '') AS LastName,
       coalesce(AddressLine, '') AS AddressLine, coalesce(City, '') AS City, coalesce(CountryCode, '') AS CountryCode,
       coalesce(BirthDate, '') AS BirthDate, coalesce(Salary, '') AS Salary, coalesce(workbook_file, '') AS workbook_file,
       coalesce(sheet_name, '') AS sheet_name, coalesce(CAST(row_no AS VARCHAR), '') AS row_no
FROM employee_sheet
