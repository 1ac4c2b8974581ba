-- Every feed line that breaks a load rule, one row per line and reason.
WITH t AS (
  SELECT SourceFile, LineNo, IngestedAt, Email, PurchaseDate, PromotionName, StoreName, ProductName, Address,
         QuantitySold,
         TRY_CAST(regexp_replace(regexp_replace(Price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2))
           AS price,
         TRY_CAST(regexp_replace(DiscountPercentage, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) AS pct
  FROM sales_feed)
SELECT DISTINCT SourceFile, LineNo, IngestedAt, reason FROM (
  SELECT *, 'email_missing' AS reason FROM t WHERE Email IS NULL
  UNION ALL SELECT *, 'purchase_date_missing' FROM t WHERE PurchaseDate IS NULL
  UNION ALL SELECT *, 'price_unreadable' FROM t WHERE price IS NULL
  UNION ALL SELECT *, 'quantity_unreadable' FROM t
    WHERE QuantitySold IS NULL OR NOT regexp_matches(QuantitySold, '[0-9]')
  UNION ALL SELECT *, 'percent_unreadable' FROM t WHERE PromotionName IS NOT NULL AND pct IS NULL
  UNION ALL SELECT *, 'store_name_too_long' FROM t WHERE length(StoreName) > 50
  UNION ALL SELECT *, 'product_name_too_long' FROM t WHERE length(ProductName) > 100
  UNION ALL SELECT *, 'address_too_long' FROM t WHERE length(Address) > 255)
