-- Product dimension after taking each product's latest line with a readable price (else its latest line).
WITH d0 AS (SELECT PurchaseDate, IngestedAt, SourceFile, LineNo, ProductName AS ProductName, Category AS Category, TRY_CAST(regexp_replace(regexp_replace(Price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) AS Price, TRY_CAST(regexp_replace(regexp_replace(PreviousPrice, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) AS PreviousPrice FROM sales_feed WHERE ProductName IS NOT NULL),
d AS (SELECT *, Price IS NOT NULL AS _readable FROM d0),
v AS (SELECT * FROM d WHERE coalesce(length(ProductName) <= 100, true) AND coalesce(length(Category) <= 50, true)),
l AS (SELECT *, row_number() OVER (PARTITION BY ProductName ORDER BY _readable DESC, PurchaseDate DESC NULLS LAST, IngestedAt DESC NULLS LAST, SourceFile DESC NULLS LAST, LineNo DESC NULLS LAST, Category DESC NULLS LAST, Price DESC NULLS LAST, PreviousPrice DESC NULLS LAST) AS rn FROM v),
latest AS (SELECT ProductName, Category, Price, PreviousPrice FROM l WHERE rn = 1)
SELECT t.ProductID, t.ProductName, t.Category, t.Price, t.PreviousPrice FROM product_dim t WHERE t.ProductName NOT IN (SELECT ProductName FROM latest)
UNION ALL
SELECT t.ProductID, x.ProductName, x.Category, x.Price, x.PreviousPrice FROM product_dim t JOIN latest x ON t.ProductName = x.ProductName
UNION ALL
SELECT (SELECT coalesce(max(ProductID), 0) FROM product_dim) + row_number() OVER (ORDER BY x.ProductName) AS ProductID,
       x.ProductName, x.Category, x.Price, x.PreviousPrice
FROM latest x WHERE x.ProductName NOT IN (SELECT ProductName FROM product_dim WHERE ProductName IS NOT NULL)
