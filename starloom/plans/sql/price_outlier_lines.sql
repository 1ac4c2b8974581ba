-- Lines whose price is more than half its product's median price away from that median.
WITH t AS (
  SELECT SourceFile, LineNo, IngestedAt, ProductName,
    TRY_CAST(regexp_replace(regexp_replace(Price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) AS Price
  FROM sales_feed WHERE ProductName IS NOT NULL),
r AS (
  SELECT ProductName, Price, row_number() OVER (PARTITION BY ProductName ORDER BY Price) AS pos,
         count(*) OVER (PARTITION BY ProductName) AS n
  FROM t WHERE Price IS NOT NULL),
m AS (SELECT ProductName, Price AS median_price FROM r WHERE pos = (n + 1) // 2)
SELECT DISTINCT t.SourceFile, t.LineNo, t.IngestedAt, t.ProductName, t.Price, m.median_price,
       CAST(t.Price - m.median_price AS DOUBLE) / CAST(m.median_price AS DOUBLE) AS deviation
FROM t JOIN m USING (ProductName)
WHERE m.median_price <> 0 AND abs(t.Price - m.median_price) > m.median_price * 0.5
