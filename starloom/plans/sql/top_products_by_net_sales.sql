-- The ten products with the highest net sales in each category.
WITH p AS (
  SELECT pd.Category, pd.ProductName, CAST(sum(f.NetSales) AS DECIMAL(20,2)) AS net_sales, count(*) AS sales
  FROM sales_fact f JOIN product_dim pd ON f.ProductID = pd.ProductID
  GROUP BY pd.ProductID, pd.Category, pd.ProductName
  HAVING sum(f.NetSales) IS NOT NULL),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Category ORDER BY net_sales DESC, ProductName ASC) AS INT) AS rank
  FROM p)
SELECT Category, rank, ProductName, net_sales, sales FROM r WHERE rank <= 10
