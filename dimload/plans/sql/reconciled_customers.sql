, dimension AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CustomerAccountNumber ORDER BY batch_date DESC, extracted_at DESC) AS k FROM customer_batches)
  WHERE k = 1),
compared AS (
  SELECT coalesce(c.CustomerAccountNumber, d.CustomerAccountNumber) AS account, c.n IS NULL AS only_dimension, d.k IS NULL AS only_store,
    c.FirstName IS NOT DISTINCT FROM d.FirstName AS f, c.LastName IS NOT DISTINCT FROM d.LastName AS l, c.Address IS NOT DISTINCT FROM d.Address AS a,
    c.City IS NOT DISTINCT FROM d.City AS ci, c.Country IS NOT DISTINCT FROM d.Country AS co, c.Continent IS NOT DISTINCT FROM d.Continent AS cn
  FROM (SELECT *, 1 AS n FROM customers) c FULL JOIN dimension d ON c.CustomerAccountNumber IS NOT DISTINCT FROM d.CustomerAccountNumber),
accounts AS (
  SELECT account, CASE WHEN bool_or(only_dimension) THEN 'only_dimension' WHEN bool_or(only_store) THEN 'only_store'
      WHEN bool_or(f AND l AND a AND ci AND co AND cn) THEN 'equal' ELSE 'different' END AS status,
    list_filter([CASE WHEN NOT bool_or(a) THEN 'Address' END, CASE WHEN NOT bool_or(ci) THEN 'City' END, CASE WHEN NOT bool_or(cn) THEN 'Continent' END,
      CASE WHEN NOT bool_or(co) THEN 'Country' END, CASE WHEN NOT bool_or(f) THEN 'FirstName' END, CASE WHEN NOT bool_or(l) THEN 'LastName' END],
      lambda x: x IS NOT NULL) AS differing
  FROM compared GROUP BY account)
SELECT account, status, CASE WHEN status = 'different' THEN differing END AS differing FROM accounts
