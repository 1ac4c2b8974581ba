-- Net sales per customer state and calendar quarter; every fact counts.
SELECT c.State, d.Year, d.Quarter, count(DISTINCT f.CustomerID) AS customers, count(*) AS sales,
       CAST(sum(f.NetSales) AS DECIMAL(20,2)) AS net_sales
FROM sales_fact f
LEFT JOIN customer_dim c ON f.CustomerID = c.CustomerID
LEFT JOIN date_dim d ON f.TimeID = d.TimeID
GROUP BY 1, 2, 3
