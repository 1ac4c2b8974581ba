-- Each month's customers and net sales split between first-time and returning buyers.
WITH f AS (
  SELECT f.CustomerID, CAST(date_trunc('month', d.Date) AS DATE) AS month_start, f.NetSales
  FROM sales_fact f JOIN date_dim d ON f.TimeID = d.TimeID WHERE f.CustomerID IS NOT NULL),
first AS (SELECT CustomerID, min(month_start) AS first_month FROM f GROUP BY 1)
SELECT month_start, CASE WHEN month_start = first_month THEN 'new' ELSE 'returning' END AS kind,
       count(DISTINCT CustomerID) AS customers, count(*) AS sales,
       CAST(coalesce(sum(NetSales), 0) AS DECIMAL(20,2)) AS net_sales
FROM f JOIN first USING (CustomerID)
GROUP BY 1, 2
