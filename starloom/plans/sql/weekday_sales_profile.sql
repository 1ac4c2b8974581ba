-- Sales volume and average sale value per day of the week.
SELECT d.DayOfWeek, count(*) AS sales, CAST(sum(f.NetSales) AS DECIMAL(20,2)) AS net_sales,
       avg(CAST(f.NetSales AS DOUBLE)) AS avg_net_per_sale
FROM sales_fact f JOIN date_dim d ON f.TimeID = d.TimeID
GROUP BY 1
