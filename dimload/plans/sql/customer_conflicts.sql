, per_account AS (
  SELECT CustomerAccountNumber, count(*) AS variant_count,
    count(DISTINCT Address) + max(CASE WHEN Address IS NULL THEN 1 ELSE 0 END) > 1 AS d_address,
    count(DISTINCT City) + max(CASE WHEN City IS NULL THEN 1 ELSE 0 END) > 1 AS d_city,
    count(DISTINCT Continent) + max(CASE WHEN Continent IS NULL THEN 1 ELSE 0 END) > 1 AS d_continent,
    count(DISTINCT Country) + max(CASE WHEN Country IS NULL THEN 1 ELSE 0 END) > 1 AS d_country,
    count(DISTINCT FirstName) + max(CASE WHEN FirstName IS NULL THEN 1 ELSE 0 END) > 1 AS d_firstname,
    count(DISTINCT LastName) + max(CASE WHEN LastName IS NULL THEN 1 ELSE 0 END) > 1 AS d_lastname
  FROM customers GROUP BY CustomerAccountNumber HAVING count(*) > 1
)
SELECT CustomerAccountNumber, variant_count,
  list_filter([CASE WHEN d_address THEN 'Address' END, CASE WHEN d_city THEN 'City' END,
               CASE WHEN d_continent THEN 'Continent' END, CASE WHEN d_country THEN 'Country' END,
               CASE WHEN d_firstname THEN 'FirstName' END, CASE WHEN d_lastname THEN 'LastName' END], lambda x: x IS NOT NULL) AS differing
FROM per_account
