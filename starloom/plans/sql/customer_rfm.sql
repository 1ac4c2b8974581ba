-- Recency, frequency and monetary value of every customer with loaded sales.
WITH c AS (
  SELECT cd.CustomerID, cd.Email, max(d.Date) AS last_purchase, count(*) AS frequency,
         CAST(coalesce(sum(f.NetSales), 0) AS DECIMAL(20,2)) AS monetary
  FROM sales_fact f JOIN customer_dim cd ON f.CustomerID = cd.CustomerID
  LEFT JOIN date_dim d ON f.TimeID = d.TimeID
  GROUP BY 1, 2)
SELECT CustomerID, Email, last_purchase,
       CAST(date_diff('day', last_purchase, (SELECT max(last_purchase) FROM c)) AS INT) AS recency_days,
       frequency, monetary
FROM c
