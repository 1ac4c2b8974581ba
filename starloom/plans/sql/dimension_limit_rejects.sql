-- Feed lines that cannot supply a dimension row because a value breaks a declared length limit.
WITH f AS (SELECT *, concat_ws(' ', FirstName, LastName) AS Name FROM sales_feed),
r AS (
  SELECT 'customer_dim' AS table_name, 'name_too_long' AS reason, Email AS key FROM f WHERE Email IS NOT NULL AND length(Name) > 100
  UNION ALL SELECT 'customer_dim', 'email_too_long', Email FROM f WHERE Email IS NOT NULL AND length(Email) > 100
  UNION ALL SELECT 'customer_dim', 'phone_number_too_long', Email FROM f WHERE Email IS NOT NULL AND length(PhoneNumber) > 100
  UNION ALL SELECT 'customer_dim', 'address_too_long', Email FROM f WHERE Email IS NOT NULL AND length(Address) > 255
  UNION ALL SELECT 'customer_dim', 'city_too_long', Email FROM f WHERE Email IS NOT NULL AND length(City) > 100
  UNION ALL SELECT 'customer_dim', 'state_too_long', Email FROM f WHERE Email IS NOT NULL AND length(State) > 100
  UNION ALL SELECT 'customer_dim', 'country_too_long', Email FROM f WHERE Email IS NOT NULL AND length(Country) > 100
  UNION ALL SELECT 'customer_dim', 'zip_code_too_long', Email FROM f WHERE Email IS NOT NULL AND length(ZipCode) > 20
  UNION ALL SELECT 'customer_dim', 'previous_city_too_long', Email FROM f WHERE Email IS NOT NULL AND length(PreviousCity) > 100
  UNION ALL SELECT 'product_dim', 'product_name_too_long', ProductName FROM f WHERE ProductName IS NOT NULL AND length(ProductName) > 100
  UNION ALL SELECT 'product_dim', 'category_too_long', ProductName FROM f WHERE ProductName IS NOT NULL AND length(Category) > 50
  UNION ALL SELECT 'store_dim', 'store_name_too_long', StoreName FROM f WHERE StoreName IS NOT NULL AND length(StoreName) > 50
  UNION ALL SELECT 'store_dim', 'store_location_too_long', StoreName FROM f WHERE StoreName IS NOT NULL AND length(StoreLocation) > 100
  UNION ALL SELECT 'store_dim', 'store_type_too_long', StoreName FROM f WHERE StoreName IS NOT NULL AND length(StoreType) > 50
  UNION ALL SELECT 'store_dim', 'manager_name_too_long', StoreName FROM f WHERE StoreName IS NOT NULL AND length(ManagerName) > 50
  UNION ALL SELECT 'payment_method_dim', 'payment_type_too_long', PaymentType FROM f WHERE PaymentType IS NOT NULL AND length(PaymentType) > 50
  UNION ALL SELECT 'payment_method_dim', 'provider_too_long', PaymentType FROM f WHERE PaymentType IS NOT NULL AND length(Provider) > 50
  UNION ALL SELECT 'promotion_dim', 'promotion_name_too_long', PromotionName FROM f WHERE PromotionName IS NOT NULL AND length(PromotionName) > 100
  UNION ALL SELECT 'promotion_dim', 'promotion_type_too_long', PromotionName FROM f WHERE PromotionName IS NOT NULL AND length(PromotionType) > 50)
SELECT table_name, reason, count(*) AS lines, count(DISTINCT key) AS keys FROM r GROUP BY 1, 2
