-- Sales, quantity and net sales per store and calendar month, for facts whose store and date match.
SELECT s.StoreName, CAST(year(d.Date) AS INT) AS year, CAST(month(d.Date) AS INT) AS month,
       count(*) AS sales, CAST(sum(f.QuantitySold) AS BIGINT) AS quantity,
       CAST(sum(f.NetSales) AS DECIMAL(20,2)) AS net_sales
FROM sales_fact f
JOIN store_dim s ON f.StoreID = s.StoreID
JOIN date_dim d ON f.TimeID = d.TimeID
GROUP BY 1, 2, 3
