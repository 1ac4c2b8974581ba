-- Fact rows whose non-NULL dimension key matches no row of that dimension.
SELECT SalesID, 'CustomerID' AS column_name, CustomerID AS missing_id FROM sales_fact
  WHERE CustomerID IS NOT NULL AND CustomerID NOT IN (SELECT CustomerID FROM customer_dim WHERE CustomerID IS NOT NULL)
UNION ALL SELECT SalesID, 'ProductID', ProductID FROM sales_fact
  WHERE ProductID IS NOT NULL AND ProductID NOT IN (SELECT ProductID FROM product_dim WHERE ProductID IS NOT NULL)
UNION ALL SELECT SalesID, 'TimeID', TimeID FROM sales_fact
  WHERE TimeID IS NOT NULL AND TimeID NOT IN (SELECT TimeID FROM date_dim WHERE TimeID IS NOT NULL)
UNION ALL SELECT SalesID, 'StoreID', StoreID FROM sales_fact
  WHERE StoreID IS NOT NULL AND StoreID NOT IN (SELECT StoreID FROM store_dim WHERE StoreID IS NOT NULL)
UNION ALL SELECT SalesID, 'PaymentMethodID', PaymentMethodID FROM sales_fact
  WHERE PaymentMethodID IS NOT NULL
    AND PaymentMethodID NOT IN (SELECT PaymentMethodID FROM payment_method_dim WHERE PaymentMethodID IS NOT NULL)
UNION ALL SELECT SalesID, 'PromotionID', PromotionID FROM sales_fact
  WHERE PromotionID IS NOT NULL AND PromotionID NOT IN (SELECT PromotionID FROM promotion_dim WHERE PromotionID IS NOT NULL)
