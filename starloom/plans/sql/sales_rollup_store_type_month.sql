-- Net sales by store type, year and month, with subtotals per (type, year), per type and a grand total.
SELECT CASE grouping(s.StoreType, year(d.Date), month(d.Date)) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
         AS level,
       s.StoreType, CAST(year(d.Date) AS INT) AS year, CAST(month(d.Date) AS INT) AS month,
       count(*) AS sales, CAST(sum(f.NetSales) AS DECIMAL(20,2)) AS net_sales
FROM sales_fact f JOIN store_dim s ON f.StoreID = s.StoreID JOIN date_dim d ON f.TimeID = d.TimeID
GROUP BY ROLLUP (s.StoreType, year(d.Date), month(d.Date))
