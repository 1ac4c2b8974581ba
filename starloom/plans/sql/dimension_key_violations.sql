-- NULL or repeated surrogate and natural keys in the six dimensions.
WITH k AS (
  SELECT 'customer_dim' AS table_name, 'CustomerID' AS key_column, CAST(CustomerID AS VARCHAR) AS key_value FROM customer_dim
  UNION ALL SELECT 'customer_dim', 'Email', Email FROM customer_dim
  UNION ALL SELECT 'product_dim', 'ProductID', CAST(ProductID AS VARCHAR) FROM product_dim
  UNION ALL SELECT 'product_dim', 'ProductName', ProductName FROM product_dim
  UNION ALL SELECT 'date_dim', 'TimeID', CAST(TimeID AS VARCHAR) FROM date_dim
  UNION ALL SELECT 'date_dim', 'Date', strftime(Date, '%Y-%m-%d') FROM date_dim
  UNION ALL SELECT 'store_dim', 'StoreID', CAST(StoreID AS VARCHAR) FROM store_dim
  UNION ALL SELECT 'store_dim', 'StoreName', StoreName FROM store_dim
  UNION ALL SELECT 'payment_method_dim', 'PaymentMethodID', CAST(PaymentMethodID AS VARCHAR) FROM payment_method_dim
  UNION ALL SELECT 'payment_method_dim', 'PaymentType', PaymentType FROM payment_method_dim
  UNION ALL SELECT 'promotion_dim', 'PromotionID', CAST(PromotionID AS VARCHAR) FROM promotion_dim
  UNION ALL SELECT 'promotion_dim', 'PromotionName', PromotionName FROM promotion_dim)
SELECT table_name, key_column, key_value, CASE WHEN key_value IS NULL THEN 'null' ELSE 'duplicate' END AS problem,
       count(*) AS rows
FROM k GROUP BY 1, 2, 3
HAVING key_value IS NULL OR count(*) > 1
