-- Per dimension: feed keys the warehouse lacks, the lines carrying them, and lines with no key.
  SELECT 'customer' AS dimension,
         count(DISTINCT CASE WHEN f.Email IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_dim d WHERE d.Email = f.Email) THEN f.Email END) AS new_keys,
         CAST(sum(CASE WHEN f.Email IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_dim d WHERE d.Email = f.Email) THEN 1 ELSE 0 END) AS BIGINT) AS new_key_lines,
         CAST(sum(CASE WHEN f.Email IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_lines
  FROM sales_feed f
UNION ALL
  SELECT 'product' AS dimension,
         count(DISTINCT CASE WHEN f.ProductName IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_dim d WHERE d.ProductName = f.ProductName) THEN f.ProductName END) AS new_keys,
         CAST(sum(CASE WHEN f.ProductName IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_dim d WHERE d.ProductName = f.ProductName) THEN 1 ELSE 0 END) AS BIGINT) AS new_key_lines,
         CAST(sum(CASE WHEN f.ProductName IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_lines
  FROM sales_feed f
UNION ALL
  SELECT 'date' AS dimension,
         count(DISTINCT CASE WHEN f.PurchaseDate IS NOT NULL AND NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.Date = f.PurchaseDate) THEN f.PurchaseDate END) AS new_keys,
         CAST(sum(CASE WHEN f.PurchaseDate IS NOT NULL AND NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.Date = f.PurchaseDate) THEN 1 ELSE 0 END) AS BIGINT) AS new_key_lines,
         CAST(sum(CASE WHEN f.PurchaseDate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_lines
  FROM sales_feed f
UNION ALL
  SELECT 'store' AS dimension,
         count(DISTINCT CASE WHEN f.StoreName IS NOT NULL AND NOT EXISTS (SELECT 1 FROM store_dim d WHERE d.StoreName = f.StoreName) THEN f.StoreName END) AS new_keys,
         CAST(sum(CASE WHEN f.StoreName IS NOT NULL AND NOT EXISTS (SELECT 1 FROM store_dim d WHERE d.StoreName = f.StoreName) THEN 1 ELSE 0 END) AS BIGINT) AS new_key_lines,
         CAST(sum(CASE WHEN f.StoreName IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_lines
  FROM sales_feed f
UNION ALL
  SELECT 'payment' AS dimension,
         count(DISTINCT CASE WHEN f.PaymentType IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payment_method_dim d WHERE d.PaymentType = f.PaymentType) THEN f.PaymentType END) AS new_keys,
         CAST(sum(CASE WHEN f.PaymentType IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payment_method_dim d WHERE d.PaymentType = f.PaymentType) THEN 1 ELSE 0 END) AS BIGINT) AS new_key_lines,
         CAST(sum(CASE WHEN f.PaymentType IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_lines
  FROM sales_feed f
UNION ALL
  SELECT 'promotion' AS dimension,
         count(DISTINCT CASE WHEN f.PromotionName IS NOT NULL AND NOT EXISTS (SELECT 1 FROM promotion_dim d WHERE d.PromotionName = f.PromotionName) THEN f.PromotionName END) AS new_keys,
         CAST(sum(CASE WHEN f.PromotionName IS NOT NULL AND NOT EXISTS (SELECT 1 FROM promotion_dim d WHERE d.PromotionName = f.PromotionName) THEN 1 ELSE 0 END) AS BIGINT) AS new_key_lines,
         CAST(sum(CASE WHEN f.PromotionName IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_lines
  FROM sales_feed f
