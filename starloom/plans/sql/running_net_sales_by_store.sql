-- Each store's daily net sales with its running total to date.
WITH g AS (
  SELECT s.StoreName, d.Date, count(*) AS sales, CAST(coalesce(sum(f.NetSales), 0) AS DECIMAL(20,2)) AS daily_net
  FROM sales_fact f JOIN store_dim s ON f.StoreID = s.StoreID JOIN date_dim d ON f.TimeID = d.TimeID
  GROUP BY 1, 2)
SELECT *, CAST(sum(daily_net) OVER (PARTITION BY StoreName ORDER BY Date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(30,2))
          AS cumulative_net
FROM g
