-- Sales per payment type and year, with each row's share of the sales of its year.
WITH g AS (
  SELECT pm.PaymentType, d.Year, count(*) AS sales, CAST(sum(f.NetSales) AS DECIMAL(20,2)) AS net_sales
  FROM sales_fact f
  LEFT JOIN payment_method_dim pm ON f.PaymentMethodID = pm.PaymentMethodID
  LEFT JOIN date_dim d ON f.TimeID = d.TimeID
  GROUP BY 1, 2)
SELECT PaymentType, Year, sales, net_sales,
       CAST(sales AS DOUBLE) / sum(sales) OVER (PARTITION BY Year) AS share_of_year
FROM g
