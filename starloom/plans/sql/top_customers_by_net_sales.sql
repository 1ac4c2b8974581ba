-- The hundred customers with the highest total net sales.
WITH c AS (
  SELECT cd.CustomerID, cd.Email, cd.Name, CAST(sum(f.NetSales) AS DECIMAL(20,2)) AS net_sales,
         count(*) AS sales, max(d.Date) AS last_purchase
  FROM sales_fact f JOIN customer_dim cd ON f.CustomerID = cd.CustomerID
  LEFT JOIN date_dim d ON f.TimeID = d.TimeID
  GROUP BY 1, 2, 3
  HAVING sum(f.NetSales) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY net_sales DESC, Email ASC) AS INT) AS rank FROM c)
SELECT rank, CustomerID, Email, Name, net_sales, sales, last_purchase FROM r WHERE rank <= 100
