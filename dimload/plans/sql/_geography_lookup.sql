-- One geography row per country code: the least (CountryName, Continent) pair, NULL lowest.
, geo AS (
  SELECT CountryCode, CountryName, Continent FROM (
    SELECT *, row_number() OVER (PARTITION BY CountryCode ORDER BY CountryName NULLS FIRST, Continent NULLS FIRST) AS rn
    FROM geography_feed) WHERE rn = 1
)
