-- Rows inserted per business day and table when every day of the feed is loaded in order: a key is
-- added on the first day it has a fitting line; a fact is skipped when a stored fact or one of an
-- earlier day has the same six keys, and lines resolve only keys known by their own day.
WITH lines AS (
  SELECT *, CAST(try_strptime(regexp_extract(SourceFile, '(\d{8})', 1), '%Y%m%d') AS DATE) AS bday FROM sales_feed),
staged AS (SELECT * FROM lines WHERE bday IS NOT NULL),
days AS (SELECT DISTINCT bday FROM staged),
cust_new AS (
  SELECT Email AS k, min(bday) AS first_day FROM staged
  WHERE Email IS NOT NULL AND coalesce(length(concat_ws(' ', FirstName, LastName)) <= 100, true) AND coalesce(length(Email) <= 100, true) AND coalesce(length(PhoneNumber) <= 100, true) AND coalesce(length(Address) <= 255, true) AND coalesce(length(City) <= 100, true) AND coalesce(length(State) <= 100, true) AND coalesce(length(Country) <= 100, true) AND coalesce(length(ZipCode) <= 20, true) AND coalesce(length(PreviousCity) <= 100, true)
    AND Email NOT IN (SELECT Email FROM customer_dim WHERE Email IS NOT NULL)
  GROUP BY 1),
cust AS (
  SELECT Email AS k, CustomerID AS id, CAST(NULL AS DATE) AS first_day FROM customer_dim
  UNION ALL
  SELECT k, (SELECT coalesce(max(CustomerID), 0) FROM customer_dim) + row_number() OVER (ORDER BY first_day, k), first_day
  FROM cust_new),
prod_lines AS (
  SELECT ProductName AS k, bday, Category AS Category, TRY_CAST(regexp_replace(regexp_replace(Price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) AS Price, TRY_CAST(regexp_replace(regexp_replace(PreviousPrice, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) AS PreviousPrice FROM staged WHERE ProductName IS NOT NULL AND coalesce(length(ProductName) <= 100, true) AND coalesce(length(Category) <= 50, true)),
prod_new AS (
  SELECT k, bday AS first_day, Price AS v
  FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY bday ASC, Category ASC NULLS LAST, Price ASC NULLS LAST, PreviousPrice ASC NULLS LAST) AS rn FROM prod_lines)
  WHERE rn = 1 AND k NOT IN (SELECT ProductName FROM product_dim WHERE ProductName IS NOT NULL)),
prod AS (
  SELECT ProductName AS k, ProductID AS id, Price AS v, CAST(NULL AS DATE) AS first_day FROM product_dim
  UNION ALL
  SELECT k, (SELECT coalesce(max(ProductID), 0) FROM product_dim) + row_number() OVER (ORDER BY first_day, k), v, first_day
  FROM prod_new),
dates_new AS (
  SELECT PurchaseDate AS k, min(bday) AS first_day FROM staged
  WHERE PurchaseDate IS NOT NULL AND true
    AND PurchaseDate NOT IN (SELECT Date FROM date_dim WHERE Date IS NOT NULL)
  GROUP BY 1),
dates AS (
  SELECT Date AS k, TimeID AS id, CAST(NULL AS DATE) AS first_day FROM date_dim
  UNION ALL
  SELECT k, (SELECT coalesce(max(TimeID), 0) FROM date_dim) + row_number() OVER (ORDER BY first_day, k), first_day
  FROM dates_new),
store_new AS (
  SELECT StoreName AS k, min(bday) AS first_day FROM staged
  WHERE StoreName IS NOT NULL AND coalesce(length(StoreName) <= 50, true) AND coalesce(length(StoreLocation) <= 100, true) AND coalesce(length(StoreType) <= 50, true) AND coalesce(length(ManagerName) <= 50, true)
    AND StoreName NOT IN (SELECT StoreName FROM store_dim WHERE StoreName IS NOT NULL)
  GROUP BY 1),
store AS (
  SELECT StoreName AS k, StoreID AS id, CAST(NULL AS DATE) AS first_day FROM store_dim
  UNION ALL
  SELECT k, (SELECT coalesce(max(StoreID), 0) FROM store_dim) + row_number() OVER (ORDER BY first_day, k), first_day
  FROM store_new),
pay_new AS (
  SELECT PaymentType AS k, min(bday) AS first_day FROM staged
  WHERE PaymentType IS NOT NULL AND coalesce(length(PaymentType) <= 50, true) AND coalesce(length(Provider) <= 50, true)
    AND PaymentType NOT IN (SELECT PaymentType FROM payment_method_dim WHERE PaymentType IS NOT NULL)
  GROUP BY 1),
pay AS (
  SELECT PaymentType AS k, PaymentMethodID AS id, CAST(NULL AS DATE) AS first_day FROM payment_method_dim
  UNION ALL
  SELECT k, (SELECT coalesce(max(PaymentMethodID), 0) FROM payment_method_dim) + row_number() OVER (ORDER BY first_day, k), first_day
  FROM pay_new),
promo_lines AS (
  SELECT PromotionName AS k, bday, TRY_CAST(regexp_replace(DiscountPercentage, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) AS DiscountPercentage, PromotionType AS PromotionType, coalesce(IsActivePromotion = 1, false) AS IsActivePromotion FROM staged WHERE PromotionName IS NOT NULL AND coalesce(length(PromotionName) <= 100, true) AND coalesce(length(PromotionType) <= 50, true)),
promo_new AS (
  SELECT k, bday AS first_day, DiscountPercentage AS v
  FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY bday ASC, DiscountPercentage ASC NULLS LAST, PromotionType ASC NULLS LAST, IsActivePromotion ASC NULLS LAST) AS rn FROM promo_lines)
  WHERE rn = 1 AND k NOT IN (SELECT PromotionName FROM promotion_dim WHERE PromotionName IS NOT NULL)),
promo AS (
  SELECT PromotionName AS k, PromotionID AS id, DiscountPercentage AS v, CAST(NULL AS DATE) AS first_day FROM promotion_dim
  UNION ALL
  SELECT k, (SELECT coalesce(max(PromotionID), 0) FROM promotion_dim) + row_number() OVER (ORDER BY first_day, k), v, first_day
  FROM promo_new),
r AS (
  SELECT f.bday, cust.id AS CustomerID, prod.id AS ProductID, dates.id AS TimeID, store.id AS StoreID,
         pay.id AS PaymentMethodID, promo.id AS PromotionID,
         TRY_CAST(regexp_replace(f.QuantitySold, '[^0-9]', '', 'g') AS INTEGER) AS QuantitySold,
         prod.v AS price, promo.v AS pct
  FROM staged f
  LEFT JOIN cust ON f.Email = cust.k AND (cust.first_day IS NULL OR cust.first_day <= f.bday)
  LEFT JOIN prod ON f.ProductName = prod.k AND (prod.first_day IS NULL OR prod.first_day <= f.bday)
  LEFT JOIN dates ON f.PurchaseDate = dates.k AND (dates.first_day IS NULL OR dates.first_day <= f.bday)
  LEFT JOIN store ON f.StoreName = store.k AND (store.first_day IS NULL OR store.first_day <= f.bday)
  LEFT JOIN pay ON f.PaymentType = pay.k AND (pay.first_day IS NULL OR pay.first_day <= f.bday)
  LEFT JOIN promo ON f.PromotionName = promo.k AND (promo.first_day IS NULL OR promo.first_day <= f.bday)),
m AS (
  SELECT *, price * QuantitySold AS raw_total, price * pct * 0.01 AS raw_discount,
         price * QuantitySold - price * pct * 0.01 AS raw_net FROM r),
c AS (
  SELECT * FROM m
  WHERE NOT ((raw_total IS NOT NULL AND TRY_CAST(round(raw_total, 2) AS DECIMAL(10,2)) IS NULL)
             OR (raw_discount IS NOT NULL AND TRY_CAST(round(raw_discount, 2) AS DECIMAL(10,2)) IS NULL)
             OR (raw_net IS NOT NULL AND TRY_CAST(round(raw_net, 2) AS DECIMAL(10,2)) IS NULL))),
known AS (
  SELECT * FROM c WHERE CustomerID IS NOT NULL AND ProductID IS NOT NULL AND TimeID IS NOT NULL
                    AND StoreID IS NOT NULL AND PaymentMethodID IS NOT NULL AND PromotionID IS NOT NULL),
first_seen AS (
  SELECT CustomerID, ProductID, TimeID, StoreID, PaymentMethodID, PromotionID, min(bday) AS first_day
  FROM known GROUP BY ALL),
kept AS (
  SELECT c.bday FROM c
  WHERE c.CustomerID IS NULL OR c.ProductID IS NULL OR c.TimeID IS NULL OR c.StoreID IS NULL
     OR c.PaymentMethodID IS NULL OR c.PromotionID IS NULL
     OR (NOT EXISTS (SELECT 1 FROM sales_fact s WHERE s.CustomerID = c.CustomerID AND s.ProductID = c.ProductID
                     AND s.TimeID = c.TimeID AND s.StoreID = c.StoreID AND s.PaymentMethodID = c.PaymentMethodID
                     AND s.PromotionID = c.PromotionID)
         AND c.bday = (SELECT first_day FROM first_seen fs WHERE fs.CustomerID = c.CustomerID
                       AND fs.ProductID = c.ProductID AND fs.TimeID = c.TimeID AND fs.StoreID = c.StoreID
                       AND fs.PaymentMethodID = c.PaymentMethodID AND fs.PromotionID = c.PromotionID))),
counts AS (
  SELECT first_day AS bday, 'customer_dim' AS table_name, count(*) AS n FROM cust_new GROUP BY 1
  UNION ALL SELECT first_day, 'product_dim', count(*) FROM prod_new GROUP BY 1
  UNION ALL SELECT first_day, 'date_dim', count(*) FROM dates_new GROUP BY 1
  UNION ALL SELECT first_day, 'store_dim', count(*) FROM store_new GROUP BY 1
  UNION ALL SELECT first_day, 'payment_method_dim', count(*) FROM pay_new GROUP BY 1
  UNION ALL SELECT first_day, 'promotion_dim', count(*) FROM promo_new GROUP BY 1
  UNION ALL SELECT bday, 'sales_fact', count(*) FROM kept GROUP BY 1),
tables AS (SELECT * FROM (VALUES ('customer_dim'), ('product_dim'), ('date_dim'), ('store_dim'),
                                 ('payment_method_dim'), ('promotion_dim'), ('sales_fact')) t(table_name))
SELECT days.bday AS business_day, tables.table_name, CAST(coalesce(counts.n, 0) AS BIGINT) AS rows_inserted
FROM days CROSS JOIN tables
LEFT JOIN counts ON counts.bday = days.bday AND counts.table_name = tables.table_name
