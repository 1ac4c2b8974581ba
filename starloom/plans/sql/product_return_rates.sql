WITH l AS (
  SELECT ProductName, QuantitySold, TRY_CAST(regexp_replace(QuantitySold, '[^0-9]', '', 'g') AS INT) AS units
  FROM sales_feed
  QUALIFY row_number() OVER (PARTITION BY SourceFile, LineNo ORDER BY IngestedAt) = 1),
u AS (
  SELECT ProductName, coalesce(sum(units) FILTER (NOT regexp_matches(QuantitySold, '^\s*-')), 0) AS units_sold,
         coalesce(sum(units) FILTER (regexp_matches(QuantitySold, '^\s*-')), 0) AS units_returned
  FROM l WHERE ProductName IS NOT NULL AND units IS NOT NULL GROUP BY ProductName)
SELECT *, units_returned::DOUBLE / nullif(units_sold, 0) AS return_rate FROM u
