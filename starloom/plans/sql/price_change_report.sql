-- Each known product's stored price against the prices the feed carries for it.
WITH t AS (
  SELECT ProductName,
    TRY_CAST(regexp_replace(regexp_replace(Price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) AS p
  FROM sales_feed)
SELECT t.ProductName, pd.Price AS stored_price, min(t.p) AS min_feed_price, max(t.p) AS max_feed_price,
       count(*) AS lines,
       CAST(sum(CASE WHEN t.p IS NOT NULL AND (pd.Price IS NULL OR t.p <> pd.Price) THEN 1 ELSE 0 END) AS BIGINT)
         AS lines_differing
FROM t JOIN product_dim pd ON t.ProductName = pd.ProductName
GROUP BY 1, 2
