-- Employee sheet rows with email, stripped salary and country, converted and tagged with the first failure.
, emp AS (
  SELECT e.EmployeeID, e.FirstName, e.LastName, e.FirstName || '.' || e.LastName || '@corp.example' AS Email,
         e.BirthDate AS bd_raw, replace(replace(e.Salary, '$', ''), ',', '') AS sal_raw,
         e.AddressLine, e.City, g.CountryName AS Country
  FROM employee_sheet e JOIN geo g ON e.CountryCode = g.CountryCode
  WHERE e.sheet_name = 'Employees$'
), emp_checked AS (
  SELECT *,
    CASE WHEN regexp_full_match(bd_raw, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(bd_raw, '%d/%m/%Y') AS DATE) END AS bd_v,
    CASE WHEN regexp_full_match(sal_raw, '-?[0-9]+') THEN TRY_CAST(sal_raw AS INTEGER) END AS sal_v
  FROM emp
), emp_tagged AS (
  SELECT *, CASE WHEN bd_raw IS NOT NULL AND bd_v IS NULL THEN 'BirthDate'
                 WHEN sal_raw IS NOT NULL AND sal_v IS NULL THEN 'Salary' END AS bad_col
  FROM emp_checked
)
