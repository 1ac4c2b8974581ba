-- Per year, daily sales on holidays against ordinary days.
SELECT d.Year, coalesce(d.IsHoliday, false) AS IsHoliday, count(DISTINCT d.Date) AS days, count(*) AS sales,
       CAST(sum(f.NetSales) AS DECIMAL(20,2)) AS net_sales,
       CAST(sum(f.NetSales) AS DOUBLE) / count(DISTINCT d.Date) AS net_per_day
FROM sales_fact f JOIN date_dim d ON f.TimeID = d.TimeID
GROUP BY 1, 2
