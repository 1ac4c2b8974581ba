-- Products bought together in one customer's purchases of one day, sharing at least three baskets.
WITH items AS (
  SELECT DISTINCT CustomerID, TimeID, ProductID FROM sales_fact
  WHERE CustomerID IS NOT NULL AND TimeID IS NOT NULL AND ProductID IS NOT NULL),
nb AS (SELECT count(*) AS baskets FROM (SELECT DISTINCT CustomerID, TimeID FROM sales_fact
                                        WHERE CustomerID IS NOT NULL AND TimeID IS NOT NULL)),
sup AS (SELECT ProductID, count(*) AS n FROM items GROUP BY 1),
pairs AS (
  SELECT a.ProductID AS pa, b.ProductID AS pb, count(*) AS together
  FROM items a JOIN items b ON a.CustomerID = b.CustomerID AND a.TimeID = b.TimeID AND a.ProductID < b.ProductID
  GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT CASE WHEN na.ProductName <= nb2.ProductName THEN na.ProductName ELSE nb2.ProductName END AS product_a,
       CASE WHEN na.ProductName <= nb2.ProductName THEN nb2.ProductName ELSE na.ProductName END AS product_b,
       together, CAST(together AS DOUBLE) / nb.baskets AS support,
       CAST(together AS DOUBLE) * nb.baskets / (sa.n * sb.n) AS lift
FROM pairs
JOIN product_dim na ON na.ProductID = pairs.pa
JOIN product_dim nb2 ON nb2.ProductID = pairs.pb
JOIN sup sa ON sa.ProductID = pairs.pa
JOIN sup sb ON sb.ProductID = pairs.pb
CROSS JOIN nb
