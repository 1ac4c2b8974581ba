-- Net sales per category and month, with the previous calendar month's figure and the growth.
WITH m AS (
  SELECT p.Category, CAST(date_trunc('month', d.Date) AS DATE) AS month_start,
         CAST(coalesce(sum(f.NetSales), 0) AS DECIMAL(20,2)) AS net_sales
  FROM sales_fact f JOIN product_dim p ON f.ProductID = p.ProductID JOIN date_dim d ON f.TimeID = d.TimeID
  GROUP BY 1, 2)
SELECT a.Category, a.month_start, a.net_sales, b.net_sales AS previous_net,
       CASE WHEN b.net_sales <> 0 THEN CAST(a.net_sales - b.net_sales AS DOUBLE) / CAST(b.net_sales AS DOUBLE) END
         AS growth
FROM m a LEFT JOIN m b
  ON a.Category IS NOT DISTINCT FROM b.Category AND b.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)
