-- Dimension rows with text over its declared length, or a missing required value.
SELECT DISTINCT * FROM (
SELECT 'customer_dim' AS table_name, CustomerID AS row_id, 'Name' AS column_name, 'too_long' AS problem, CAST(length(Name) AS INT) AS length FROM customer_dim WHERE length(Name) > 100
UNION ALL SELECT 'customer_dim' AS table_name, CustomerID AS row_id, 'Email' AS column_name, 'too_long' AS problem, CAST(length(Email) AS INT) AS length FROM customer_dim WHERE length(Email) > 100
UNION ALL SELECT 'customer_dim' AS table_name, CustomerID AS row_id, 'PhoneNumber' AS column_name, 'too_long' AS problem, CAST(length(PhoneNumber) AS INT) AS length FROM customer_dim WHERE length(PhoneNumber) > 100
UNION ALL SELECT 'customer_dim' AS table_name, CustomerID AS row_id, 'Address' AS column_name, 'too_long' AS problem, CAST(length(Address) AS INT) AS length FROM customer_dim WHERE length(Address) > 255
UNION ALL SELECT 'customer_dim' AS table_name, CustomerID AS row_id, 'City' AS column_name, 'too_long' AS problem, CAST(length(City) AS INT) AS length FROM customer_dim WHERE length(City) > 100
UNION ALL SELECT 'customer_dim' AS table_name, CustomerID AS row_id, 'State' AS column_name, 'too_long' AS problem, CAST(length(State) AS INT) AS length FROM customer_dim WHERE length(State) > 100
UNION ALL SELECT 'customer_dim' AS table_name, CustomerID AS row_id, 'Country' AS column_name, 'too_long' AS problem, CAST(length(Country) AS INT) AS length FROM customer_dim WHERE length(Country) > 100
UNION ALL SELECT 'customer_dim' AS table_name, CustomerID AS row_id, 'ZipCode' AS column_name, 'too_long' AS problem, CAST(length(ZipCode) AS INT) AS length FROM customer_dim WHERE length(ZipCode) > 20
UNION ALL SELECT 'customer_dim' AS table_name, CustomerID AS row_id, 'PreviousCity' AS column_name, 'too_long' AS problem, CAST(length(PreviousCity) AS INT) AS length FROM customer_dim WHERE length(PreviousCity) > 100
UNION ALL SELECT 'customer_dim', CustomerID, 'Name', 'missing', CAST(NULL AS INT) FROM customer_dim WHERE Name IS NULL
UNION ALL SELECT 'customer_dim', CustomerID, 'Email', 'missing', CAST(NULL AS INT) FROM customer_dim WHERE Email IS NULL
UNION ALL SELECT 'product_dim' AS table_name, ProductID AS row_id, 'ProductName' AS column_name, 'too_long' AS problem, CAST(length(ProductName) AS INT) AS length FROM product_dim WHERE length(ProductName) > 100
UNION ALL SELECT 'product_dim' AS table_name, ProductID AS row_id, 'Category' AS column_name, 'too_long' AS problem, CAST(length(Category) AS INT) AS length FROM product_dim WHERE length(Category) > 50
UNION ALL SELECT 'product_dim', ProductID, 'ProductName', 'missing', CAST(NULL AS INT) FROM product_dim WHERE ProductName IS NULL
UNION ALL SELECT 'date_dim' AS table_name, TimeID AS row_id, 'DayOfWeek' AS column_name, 'too_long' AS problem, CAST(length(DayOfWeek) AS INT) AS length FROM date_dim WHERE length(DayOfWeek) > 15
UNION ALL SELECT 'date_dim' AS table_name, TimeID AS row_id, 'Month' AS column_name, 'too_long' AS problem, CAST(length(Month) AS INT) AS length FROM date_dim WHERE length(Month) > 9
UNION ALL SELECT 'date_dim' AS table_name, TimeID AS row_id, 'Quarter' AS column_name, 'too_long' AS problem, CAST(length(Quarter) AS INT) AS length FROM date_dim WHERE length(Quarter) > 2
UNION ALL SELECT 'date_dim', TimeID, 'Date', 'missing', CAST(NULL AS INT) FROM date_dim WHERE Date IS NULL
UNION ALL SELECT 'store_dim' AS table_name, StoreID AS row_id, 'StoreName' AS column_name, 'too_long' AS problem, CAST(length(StoreName) AS INT) AS length FROM store_dim WHERE length(StoreName) > 50
UNION ALL SELECT 'store_dim' AS table_name, StoreID AS row_id, 'StoreLocation' AS column_name, 'too_long' AS problem, CAST(length(StoreLocation) AS INT) AS length FROM store_dim WHERE length(StoreLocation) > 100
UNION ALL SELECT 'store_dim' AS table_name, StoreID AS row_id, 'StoreType' AS column_name, 'too_long' AS problem, CAST(length(StoreType) AS INT) AS length FROM store_dim WHERE length(StoreType) > 50
UNION ALL SELECT 'store_dim' AS table_name, StoreID AS row_id, 'ManagerName' AS column_name, 'too_long' AS problem, CAST(length(ManagerName) AS INT) AS length FROM store_dim WHERE length(ManagerName) > 50
UNION ALL SELECT 'store_dim', StoreID, 'StoreName', 'missing', CAST(NULL AS INT) FROM store_dim WHERE StoreName IS NULL
UNION ALL SELECT 'payment_method_dim' AS table_name, PaymentMethodID AS row_id, 'PaymentType' AS column_name, 'too_long' AS problem, CAST(length(PaymentType) AS INT) AS length FROM payment_method_dim WHERE length(PaymentType) > 50
UNION ALL SELECT 'payment_method_dim' AS table_name, PaymentMethodID AS row_id, 'Provider' AS column_name, 'too_long' AS problem, CAST(length(Provider) AS INT) AS length FROM payment_method_dim WHERE length(Provider) > 50
UNION ALL SELECT 'payment_method_dim', PaymentMethodID, 'PaymentType', 'missing', CAST(NULL AS INT) FROM payment_method_dim WHERE PaymentType IS NULL
UNION ALL SELECT 'promotion_dim' AS table_name, PromotionID AS row_id, 'PromotionName' AS column_name, 'too_long' AS problem, CAST(length(PromotionName) AS INT) AS length FROM promotion_dim WHERE length(PromotionName) > 100
UNION ALL SELECT 'promotion_dim' AS table_name, PromotionID AS row_id, 'PromotionType' AS column_name, 'too_long' AS problem, CAST(length(PromotionType) AS INT) AS length FROM promotion_dim WHERE length(PromotionType) > 50
UNION ALL SELECT 'promotion_dim', PromotionID, 'PromotionName', 'missing', CAST(NULL AS INT) FROM promotion_dim WHERE PromotionName IS NULL
)
