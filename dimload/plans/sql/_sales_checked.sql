-- Staged sales lines with each checked column converted (NULL when it fails) and the first failure.
-- Shared prefix of the ODS sales queries; the AT run time is 2025-01-01 00:00:00.
WITH conv AS (
  SELECT *,
    CASE WHEN regexp_full_match(OrderDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(OrderDate, '%d/%m/%Y') END AS od_v,
    CASE WHEN regexp_full_match(ShipDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(ShipDate, '%d/%m/%Y') END AS sd_v,
    CASE WHEN regexp_full_match(replace(SubTotal, ',', '.'), '-?[0-9]{1,6}(\.[0-9]+)?') THEN TRY_CAST(replace(SubTotal, ',', '.') AS DECIMAL(10,4)) END AS st_v,
    CASE WHEN regexp_full_match(replace(TotalCost, ',', '.'), '-?[0-9]{1,6}(\.[0-9]+)?') THEN TRY_CAST(replace(TotalCost, ',', '.') AS DECIMAL(10,4)) END AS tc_v
  FROM sales_feed
), checked AS (
  SELECT *,
    CASE WHEN OrderDate IS NOT NULL AND od_v IS NULL THEN 'OrderDate'
         WHEN ShipDate IS NOT NULL AND sd_v IS NULL THEN 'ShipDate'
         WHEN SubTotal IS NOT NULL AND st_v IS NULL THEN 'SubTotal'
         WHEN TotalCost IS NOT NULL AND tc_v IS NULL THEN 'TotalCost' END AS bad_col
  FROM conv
)
