WITH m AS (
  SELECT StoreID, year(Date) AS y, month(Date) AS m, sum(NetSales) AS net
  FROM sales_fact JOIN store_dim USING (StoreID) JOIN date_dim USING (TimeID) GROUP BY ALL)
SELECT a.y AS year, a.m AS month, count(*) AS stores, sum(a.net) AS net_sales, sum(b.net) AS previous_net_sales,
       (sum(a.net) - sum(b.net))::DOUBLE / nullif(sum(b.net), 0)::DOUBLE AS growth
FROM m a JOIN m b ON a.StoreID = b.StoreID AND a.m = b.m AND a.y = b.y + 1
GROUP BY ALL
