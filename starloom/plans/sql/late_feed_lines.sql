-- Sales that reached the feed more than one day after the purchase.
WITH b AS (
  SELECT SourceFile, LineNo, PurchaseDate,
         CAST(try_strptime(regexp_extract(SourceFile, '(\d{8})', 1), '%Y%m%d') AS DATE) AS business_day
  FROM sales_feed)
SELECT SourceFile, LineNo, any_value(business_day) AS business_day, min(PurchaseDate) AS PurchaseDate,
       CAST(date_diff('day', min(PurchaseDate), any_value(business_day)) AS INT) AS days_late
FROM b WHERE PurchaseDate < business_day - INTERVAL 1 DAY
GROUP BY 1, 2
