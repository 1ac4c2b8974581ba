-- Descriptive fields taking two or more values under one exact natural key of the feed.
SELECT * FROM (
  SELECT 'customer' AS dimension, Email AS key_value, 'FirstName' AS attribute, count(DISTINCT FirstName) AS distinct_values
  FROM sales_feed WHERE Email IS NOT NULL GROUP BY Email
  UNION ALL
  SELECT 'customer' AS dimension, Email AS key_value, 'LastName' AS attribute, count(DISTINCT LastName) AS distinct_values
  FROM sales_feed WHERE Email IS NOT NULL GROUP BY Email
  UNION ALL
  SELECT 'customer' AS dimension, Email AS key_value, 'PhoneNumber' AS attribute, count(DISTINCT PhoneNumber) AS distinct_values
  FROM sales_feed WHERE Email IS NOT NULL GROUP BY Email
  UNION ALL
  SELECT 'customer' AS dimension, Email AS key_value, 'Address' AS attribute, count(DISTINCT Address) AS distinct_values
  FROM sales_feed WHERE Email IS NOT NULL GROUP BY Email
  UNION ALL
  SELECT 'customer' AS dimension, Email AS key_value, 'City' AS attribute, count(DISTINCT City) AS distinct_values
  FROM sales_feed WHERE Email IS NOT NULL GROUP BY Email
  UNION ALL
  SELECT 'customer' AS dimension, Email AS key_value, 'State' AS attribute, count(DISTINCT State) AS distinct_values
  FROM sales_feed WHERE Email IS NOT NULL GROUP BY Email
  UNION ALL
  SELECT 'customer' AS dimension, Email AS key_value, 'Country' AS attribute, count(DISTINCT Country) AS distinct_values
  FROM sales_feed WHERE Email IS NOT NULL GROUP BY Email
  UNION ALL
  SELECT 'customer' AS dimension, Email AS key_value, 'ZipCode' AS attribute, count(DISTINCT ZipCode) AS distinct_values
  FROM sales_feed WHERE Email IS NOT NULL GROUP BY Email
  UNION ALL
  SELECT 'customer' AS dimension, Email AS key_value, 'PreviousCity' AS attribute, count(DISTINCT PreviousCity) AS distinct_values
  FROM sales_feed WHERE Email IS NOT NULL GROUP BY Email
  UNION ALL
  SELECT 'product' AS dimension, ProductName AS key_value, 'Category' AS attribute, count(DISTINCT Category) AS distinct_values
  FROM sales_feed WHERE ProductName IS NOT NULL GROUP BY ProductName
  UNION ALL
  SELECT 'product' AS dimension, ProductName AS key_value, 'Price' AS attribute, count(DISTINCT Price) AS distinct_values
  FROM sales_feed WHERE ProductName IS NOT NULL GROUP BY ProductName
  UNION ALL
  SELECT 'product' AS dimension, ProductName AS key_value, 'PreviousPrice' AS attribute, count(DISTINCT PreviousPrice) AS distinct_values
  FROM sales_feed WHERE ProductName IS NOT NULL GROUP BY ProductName
  UNION ALL
  SELECT 'store' AS dimension, StoreName AS key_value, 'StoreLocation' AS attribute, count(DISTINCT StoreLocation) AS distinct_values
  FROM sales_feed WHERE StoreName IS NOT NULL GROUP BY StoreName
  UNION ALL
  SELECT 'store' AS dimension, StoreName AS key_value, 'StoreType' AS attribute, count(DISTINCT StoreType) AS distinct_values
  FROM sales_feed WHERE StoreName IS NOT NULL GROUP BY StoreName
  UNION ALL
  SELECT 'store' AS dimension, StoreName AS key_value, 'OpeningDate' AS attribute, count(DISTINCT OpeningDate) AS distinct_values
  FROM sales_feed WHERE StoreName IS NOT NULL GROUP BY StoreName
  UNION ALL
  SELECT 'store' AS dimension, StoreName AS key_value, 'ManagerName' AS attribute, count(DISTINCT ManagerName) AS distinct_values
  FROM sales_feed WHERE StoreName IS NOT NULL GROUP BY StoreName
  UNION ALL
  SELECT 'payment' AS dimension, PaymentType AS key_value, 'Provider' AS attribute, count(DISTINCT Provider) AS distinct_values
  FROM sales_feed WHERE PaymentType IS NOT NULL GROUP BY PaymentType
  UNION ALL
  SELECT 'promotion' AS dimension, PromotionName AS key_value, 'DiscountPercentage' AS attribute, count(DISTINCT DiscountPercentage) AS distinct_values
  FROM sales_feed WHERE PromotionName IS NOT NULL GROUP BY PromotionName
  UNION ALL
  SELECT 'promotion' AS dimension, PromotionName AS key_value, 'PromotionType' AS attribute, count(DISTINCT PromotionType) AS distinct_values
  FROM sales_feed WHERE PromotionName IS NOT NULL GROUP BY PromotionName
  UNION ALL
  SELECT 'promotion' AS dimension, PromotionName AS key_value, 'IsActivePromotion' AS attribute, count(DISTINCT IsActivePromotion) AS distinct_values
  FROM sales_feed WHERE PromotionName IS NOT NULL GROUP BY PromotionName
) WHERE distinct_values >= 2
