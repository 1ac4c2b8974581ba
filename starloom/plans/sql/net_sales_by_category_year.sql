-- Quantity and sales measures per product category and calendar year; every fact counts once.
SELECT p.Category, d.Year,
       count(*) AS sales,
       CAST(sum(f.QuantitySold) AS BIGINT) AS quantity,
       CAST(sum(f.TotalSales) AS DECIMAL(20,2)) AS total_sales,
       CAST(sum(f.DiscountAmount) AS DECIMAL(20,2)) AS discount_amount,
       CAST(sum(f.NetSales) AS DECIMAL(20,2)) AS net_sales
FROM sales_fact f
LEFT JOIN product_dim p ON f.ProductID = p.ProductID
LEFT JOIN date_dim d ON f.TimeID = d.TimeID
GROUP BY p.Category, d.Year
