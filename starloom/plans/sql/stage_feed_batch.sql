-- Staging after staging the latest business day: every feed line of that day's files, unchanged.
WITH d AS (SELECT SourceFile, CAST(try_strptime(regexp_extract(SourceFile, '(\d{8})', 1), '%Y%m%d') AS DATE) AS day
           FROM sales_feed)
SELECT SourceFile, LineNo, FirstName, LastName, Email, PhoneNumber, Address, City, State, Country, ZipCode,
       PreviousCity, ProductName, Category, Price, PreviousPrice, PurchaseDate, StoreName, StoreLocation, StoreType,
       OpeningDate, ManagerName, PaymentType, Provider, PromotionName, DiscountPercentage, PromotionType,
       IsActivePromotion, QuantitySold, TotalSales, DiscountAmount, NetSales
FROM sales_feed
WHERE CAST(try_strptime(regexp_extract(SourceFile, '(\d{8})', 1), '%Y%m%d') AS DATE) = (SELECT max(day) FROM d)
