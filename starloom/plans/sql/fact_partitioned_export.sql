-- Rows and net sales per (year, month) of the fact's sale date; unmatched dates in one NULL partition.
SELECT CAST(year(d.Date) AS INT) AS year, CAST(month(d.Date) AS INT) AS month, count(*) AS rows,
       CAST(sum(f.NetSales) AS DECIMAL(20,2)) AS net_sales
FROM sales_fact f LEFT JOIN date_dim d ON f.TimeID = d.TimeID
GROUP BY 1, 2
