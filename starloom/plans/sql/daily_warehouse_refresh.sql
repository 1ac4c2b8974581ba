-- Rows inserted per table by loading the latest business day's files: its lines go through the six
-- dimension loads and the fact load, with the rules of the whole-feed loads.
WITH day AS (
  SELECT max(CAST(try_strptime(regexp_extract(SourceFile, '(\d{8})', 1), '%Y%m%d') AS DATE)) AS d FROM sales_feed),
batch AS (
  SELECT * FROM sales_feed
  WHERE CAST(try_strptime(regexp_extract(SourceFile, '(\d{8})', 1), '%Y%m%d') AS DATE) = (SELECT d FROM day)),
cust_new AS (
  SELECT DISTINCT Email AS k FROM batch
  WHERE Email IS NOT NULL AND coalesce(length(concat_ws(' ', FirstName, LastName)) <= 100, true) AND coalesce(length(Email) <= 100, true) AND coalesce(length(PhoneNumber) <= 100, true) AND coalesce(length(Address) <= 255, true) AND coalesce(length(City) <= 100, true) AND coalesce(length(State) <= 100, true) AND coalesce(length(Country) <= 100, true) AND coalesce(length(ZipCode) <= 20, true) AND coalesce(length(PreviousCity) <= 100, true) AND Email NOT IN (SELECT Email FROM customer_dim WHERE Email IS NOT NULL)),
cust AS (
  SELECT Email AS k, CustomerID AS id FROM customer_dim
  UNION ALL
  SELECT k, (SELECT coalesce(max(CustomerID), 0) FROM customer_dim) + row_number() OVER (ORDER BY k) FROM cust_new),
prod_lines AS (
  SELECT ProductName AS k, Category AS Category, TRY_CAST(regexp_replace(regexp_replace(Price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) AS Price, TRY_CAST(regexp_replace(regexp_replace(PreviousPrice, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) AS PreviousPrice FROM batch WHERE ProductName IS NOT NULL AND coalesce(length(ProductName) <= 100, true) AND coalesce(length(Category) <= 50, true)),
prod_new AS (
  SELECT k, Price AS v FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY Category ASC NULLS LAST, Price ASC NULLS LAST, PreviousPrice ASC NULLS LAST) AS rn FROM prod_lines)
  WHERE rn = 1 AND k NOT IN (SELECT ProductName FROM product_dim WHERE ProductName IS NOT NULL)),
prod AS (
  SELECT ProductName AS k, ProductID AS id, Price AS v FROM product_dim
  UNION ALL
  SELECT k, (SELECT coalesce(max(ProductID), 0) FROM product_dim) + row_number() OVER (ORDER BY k), v FROM prod_new),
dates_new AS (
  SELECT DISTINCT PurchaseDate AS k FROM batch
  WHERE PurchaseDate IS NOT NULL AND true AND PurchaseDate NOT IN (SELECT Date FROM date_dim WHERE Date IS NOT NULL)),
dates AS (
  SELECT Date AS k, TimeID AS id FROM date_dim
  UNION ALL
  SELECT k, (SELECT coalesce(max(TimeID), 0) FROM date_dim) + row_number() OVER (ORDER BY k) FROM dates_new),
store_new AS (
  SELECT DISTINCT StoreName AS k FROM batch
  WHERE StoreName IS NOT NULL AND coalesce(length(StoreName) <= 50, true) AND coalesce(length(StoreLocation) <= 100, true) AND coalesce(length(StoreType) <= 50, true) AND coalesce(length(ManagerName) <= 50, true) AND StoreName NOT IN (SELECT StoreName FROM store_dim WHERE StoreName IS NOT NULL)),
store AS (
  SELECT StoreName AS k, StoreID AS id FROM store_dim
  UNION ALL
  SELECT k, (SELECT coalesce(max(StoreID), 0) FROM store_dim) + row_number() OVER (ORDER BY k) FROM store_new),
pay_new AS (
  SELECT DISTINCT PaymentType AS k FROM batch
  WHERE PaymentType IS NOT NULL AND coalesce(length(PaymentType) <= 50, true) AND coalesce(length(Provider) <= 50, true) AND PaymentType NOT IN (SELECT PaymentType FROM payment_method_dim WHERE PaymentType IS NOT NULL)),
pay AS (
  SELECT PaymentType AS k, PaymentMethodID AS id FROM payment_method_dim
  UNION ALL
  SELECT k, (SELECT coalesce(max(PaymentMethodID), 0) FROM payment_method_dim) + row_number() OVER (ORDER BY k) FROM pay_new),
promo_lines AS (
  SELECT PromotionName AS k, TRY_CAST(regexp_replace(DiscountPercentage, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) AS DiscountPercentage, PromotionType AS PromotionType, coalesce(IsActivePromotion = 1, false) AS IsActivePromotion FROM batch WHERE PromotionName IS NOT NULL AND coalesce(length(PromotionName) <= 100, true) AND coalesce(length(PromotionType) <= 50, true)),
promo_new AS (
  SELECT k, DiscountPercentage AS v FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY DiscountPercentage ASC NULLS LAST, PromotionType ASC NULLS LAST, IsActivePromotion ASC NULLS LAST) AS rn FROM promo_lines)
  WHERE rn = 1 AND k NOT IN (SELECT PromotionName FROM promotion_dim WHERE PromotionName IS NOT NULL)),
promo AS (
  SELECT PromotionName AS k, PromotionID AS id, DiscountPercentage AS v FROM promotion_dim
  UNION ALL
  SELECT k, (SELECT coalesce(max(PromotionID), 0) FROM promotion_dim) + row_number() OVER (ORDER BY k), v FROM promo_new),
r AS (
  SELECT f.SourceFile, f.LineNo, cust.id AS CustomerID, prod.id AS ProductID, dates.id AS TimeID, store.id AS StoreID,
         pay.id AS PaymentMethodID, promo.id AS PromotionID,
         TRY_CAST(regexp_replace(f.QuantitySold, '[^0-9]', '', 'g') AS INTEGER) AS QuantitySold,
         prod.v AS price, promo.v AS pct
  FROM batch f
  LEFT JOIN cust ON f.Email = cust.k
  LEFT JOIN prod ON f.ProductName = prod.k
  LEFT JOIN dates ON f.PurchaseDate = dates.k
  LEFT JOIN store ON f.StoreName = store.k
  LEFT JOIN pay ON f.PaymentType = pay.k
  LEFT JOIN promo ON f.PromotionName = promo.k),
m AS (
  SELECT *, price * QuantitySold AS raw_total, price * pct * 0.01 AS raw_discount,
         price * QuantitySold - price * pct * 0.01 AS raw_net FROM r),
c AS (
  SELECT *, TRY_CAST(round(raw_total, 2) AS DECIMAL(10,2)) AS TotalSales,
         TRY_CAST(round(raw_discount, 2) AS DECIMAL(10,2)) AS DiscountAmount,
         TRY_CAST(round(raw_net, 2) AS DECIMAL(10,2)) AS NetSales FROM m),
keep AS (
  SELECT * FROM c
  WHERE NOT ((raw_total IS NOT NULL AND TotalSales IS NULL) OR (raw_discount IS NOT NULL AND DiscountAmount IS NULL)
             OR (raw_net IS NOT NULL AND NetSales IS NULL))
    AND (CustomerID IS NULL OR ProductID IS NULL OR TimeID IS NULL OR StoreID IS NULL OR PaymentMethodID IS NULL
         OR PromotionID IS NULL
         OR NOT EXISTS (SELECT 1 FROM sales_fact s WHERE s.CustomerID = c.CustomerID AND s.ProductID = c.ProductID
                        AND s.TimeID = c.TimeID AND s.StoreID = c.StoreID AND s.PaymentMethodID = c.PaymentMethodID
                        AND s.PromotionID = c.PromotionID)))
SELECT 'customer_dim' AS table_name, (SELECT count(*) FROM cust_new) AS rows_inserted
UNION ALL SELECT 'product_dim', (SELECT count(*) FROM prod_new)
UNION ALL SELECT 'date_dim', (SELECT count(*) FROM dates_new)
UNION ALL SELECT 'store_dim', (SELECT count(*) FROM store_new)
UNION ALL SELECT 'payment_method_dim', (SELECT count(*) FROM pay_new)
UNION ALL SELECT 'promotion_dim', (SELECT count(*) FROM promo_new)
UNION ALL SELECT 'sales_fact', (SELECT count(*) FROM keep)
