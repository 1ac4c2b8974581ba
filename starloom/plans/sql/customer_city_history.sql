-- Each customer's periods of living in one city, in purchase order.
WITH r AS (
  SELECT Email, City, PurchaseDate, IngestedAt, SourceFile, LineNo,
         CASE WHEN lag(City) OVER w IS NOT DISTINCT FROM City THEN 0 ELSE 1 END AS s
  FROM sales_feed
  WHERE Email IS NOT NULL AND City IS NOT NULL AND PurchaseDate IS NOT NULL
  WINDOW w AS (PARTITION BY Email ORDER BY PurchaseDate, IngestedAt, SourceFile, LineNo)),
n AS (
  SELECT *, sum(s) OVER (PARTITION BY Email ORDER BY PurchaseDate, IngestedAt, SourceFile, LineNo
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM r),
p AS (SELECT Email, period, any_value(City) AS City, min(PurchaseDate) AS valid_from, count(*) AS lines
      FROM n GROUP BY 1, 2)
SELECT Email, CAST(period AS INT) AS period, City, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY Email ORDER BY period) - INTERVAL 1 DAY AS DATE) AS valid_to,
       lead(valid_from) OVER (PARTITION BY Email ORDER BY period) IS NULL AS is_current, lines
FROM p
