-- Product dimension after adding each feed ProductName it lacks: values from the smallest fitting line (NULLs last), new ids in key order.
WITH d AS (SELECT ProductName AS ProductName, Category AS Category, TRY_CAST(regexp_replace(regexp_replace(Price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) AS Price, TRY_CAST(regexp_replace(regexp_replace(PreviousPrice, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) AS PreviousPrice FROM sales_feed WHERE ProductName IS NOT NULL),
v AS (SELECT * FROM d WHERE coalesce(length(ProductName) <= 100, true) AND coalesce(length(Category) <= 50, true)),
p AS (SELECT *, row_number() OVER (PARTITION BY ProductName ORDER BY Category ASC NULLS LAST, Price ASC NULLS LAST, PreviousPrice ASC NULLS LAST) AS rn FROM v),
n AS (SELECT * FROM p WHERE rn = 1 AND ProductName NOT IN (SELECT ProductName FROM product_dim WHERE ProductName IS NOT NULL))
SELECT ProductID, ProductName, Category, Price, PreviousPrice FROM product_dim
UNION ALL
SELECT (SELECT coalesce(max(ProductID), 0) FROM product_dim) + row_number() OVER (ORDER BY ProductName) AS ProductID, ProductName, Category, Price, PreviousPrice
FROM n
