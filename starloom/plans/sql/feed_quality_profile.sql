-- Missing, blank and distinct values of each of the 30 source fields of the feed.
SELECT 'FirstName' AS column_name, count(*) AS rows, count(*) - count(FirstName) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(FirstName, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT FirstName) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'LastName' AS column_name, count(*) AS rows, count(*) - count(LastName) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(LastName, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT LastName) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'Email' AS column_name, count(*) AS rows, count(*) - count(Email) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(Email, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT Email) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'PhoneNumber' AS column_name, count(*) AS rows, count(*) - count(PhoneNumber) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(PhoneNumber, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT PhoneNumber) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'Address' AS column_name, count(*) AS rows, count(*) - count(Address) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(Address, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT Address) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'City' AS column_name, count(*) AS rows, count(*) - count(City) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(City, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT City) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'State' AS column_name, count(*) AS rows, count(*) - count(State) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(State, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT State) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'Country' AS column_name, count(*) AS rows, count(*) - count(Country) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(Country, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT Country) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'ZipCode' AS column_name, count(*) AS rows, count(*) - count(ZipCode) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(ZipCode, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT ZipCode) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'PreviousCity' AS column_name, count(*) AS rows, count(*) - count(PreviousCity) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(PreviousCity, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT PreviousCity) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'ProductName' AS column_name, count(*) AS rows, count(*) - count(ProductName) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(ProductName, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT ProductName) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'Category' AS column_name, count(*) AS rows, count(*) - count(Category) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(Category, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT Category) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'Price' AS column_name, count(*) AS rows, count(*) - count(Price) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(Price, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT Price) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'PreviousPrice' AS column_name, count(*) AS rows, count(*) - count(PreviousPrice) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(PreviousPrice, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT PreviousPrice) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'PurchaseDate' AS column_name, count(*) AS rows, count(*) - count(PurchaseDate) AS null_count,
       CAST(coalesce(0, 0) AS BIGINT) AS empty_count, count(DISTINCT PurchaseDate) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'StoreName' AS column_name, count(*) AS rows, count(*) - count(StoreName) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(StoreName, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT StoreName) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'StoreLocation' AS column_name, count(*) AS rows, count(*) - count(StoreLocation) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(StoreLocation, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT StoreLocation) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'StoreType' AS column_name, count(*) AS rows, count(*) - count(StoreType) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(StoreType, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT StoreType) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'OpeningDate' AS column_name, count(*) AS rows, count(*) - count(OpeningDate) AS null_count,
       CAST(coalesce(0, 0) AS BIGINT) AS empty_count, count(DISTINCT OpeningDate) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'ManagerName' AS column_name, count(*) AS rows, count(*) - count(ManagerName) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(ManagerName, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT ManagerName) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'PaymentType' AS column_name, count(*) AS rows, count(*) - count(PaymentType) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(PaymentType, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT PaymentType) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'Provider' AS column_name, count(*) AS rows, count(*) - count(Provider) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(Provider, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT Provider) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'PromotionName' AS column_name, count(*) AS rows, count(*) - count(PromotionName) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(PromotionName, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT PromotionName) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'DiscountPercentage' AS column_name, count(*) AS rows, count(*) - count(DiscountPercentage) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(DiscountPercentage, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT DiscountPercentage) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'PromotionType' AS column_name, count(*) AS rows, count(*) - count(PromotionType) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(PromotionType, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT PromotionType) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'IsActivePromotion' AS column_name, count(*) AS rows, count(*) - count(IsActivePromotion) AS null_count,
       CAST(coalesce(0, 0) AS BIGINT) AS empty_count, count(DISTINCT IsActivePromotion) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'QuantitySold' AS column_name, count(*) AS rows, count(*) - count(QuantitySold) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(QuantitySold, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT QuantitySold) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'TotalSales' AS column_name, count(*) AS rows, count(*) - count(TotalSales) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(TotalSales, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT TotalSales) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'DiscountAmount' AS column_name, count(*) AS rows, count(*) - count(DiscountAmount) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(DiscountAmount, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT DiscountAmount) AS distinct_count
FROM sales_feed
UNION ALL
SELECT 'NetSales' AS column_name, count(*) AS rows, count(*) - count(NetSales) AS null_count,
       CAST(coalesce(sum(CASE WHEN regexp_replace(NetSales, '^\s+|\s+$', '', 'g') = '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS empty_count, count(DISTINCT NetSales) AS distinct_count
FROM sales_feed
