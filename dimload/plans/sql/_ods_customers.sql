-- Distinct customers of the sales lines with country name and continent.
, customers AS (
  SELECT c.CustomerAccountNumber, c.CustomerFirstName AS FirstName, c.CustomerLastName AS LastName,
         c.CustomerAddr AS Address, c.CustomerCity AS City, g.CountryName AS Country, g.Continent
  FROM (SELECT DISTINCT CustomerAccountNumber, CustomerFirstName, CustomerLastName, CustomerAddr, CustomerCity, CustomerCountry
        FROM sales_feed) c
  JOIN geo g ON c.CustomerCountry = g.CountryCode
)
