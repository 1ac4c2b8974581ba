-- Feed lines that landed more than once with all 33 fields equal, and their number of copies.
SELECT SourceFile, LineNo, IngestedAt, count(*) AS copies
FROM sales_feed
GROUP BY SourceFile, LineNo, IngestedAt, FirstName, LastName, Email, PhoneNumber, Address, City, State, Country, ZipCode, PreviousCity, ProductName, Category, Price, PreviousPrice, PurchaseDate, StoreName, StoreLocation, StoreType, OpeningDate, ManagerName, PaymentType, Provider, PromotionName, DiscountPercentage, PromotionType, IsActivePromotion, QuantitySold, TotalSales, DiscountAmount, NetSales
HAVING count(*) > 1
