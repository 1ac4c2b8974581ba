-- Customer dimension after adding each feed Email it lacks: values from the smallest fitting line (NULLs last), new ids in key order.
WITH d AS (SELECT concat_ws(' ', FirstName, LastName) AS Name, Email AS Email, PhoneNumber AS PhoneNumber, Address AS Address, City AS City, State AS State, Country AS Country, ZipCode AS ZipCode, PreviousCity AS PreviousCity FROM sales_feed WHERE Email IS NOT NULL),
v AS (SELECT * FROM d WHERE coalesce(length(Name) <= 100, true) AND coalesce(length(Email) <= 100, true) AND coalesce(length(PhoneNumber) <= 100, true) AND coalesce(length(Address) <= 255, true) AND coalesce(length(City) <= 100, true) AND coalesce(length(State) <= 100, true) AND coalesce(length(Country) <= 100, true) AND coalesce(length(ZipCode) <= 20, true) AND coalesce(length(PreviousCity) <= 100, true)),
p AS (SELECT *, row_number() OVER (PARTITION BY Email ORDER BY Name ASC NULLS LAST, PhoneNumber ASC NULLS LAST, Address ASC NULLS LAST, City ASC NULLS LAST, State ASC NULLS LAST, Country ASC NULLS LAST, ZipCode ASC NULLS LAST, PreviousCity ASC NULLS LAST) AS rn FROM v),
n AS (SELECT * FROM p WHERE rn = 1 AND Email NOT IN (SELECT Email FROM customer_dim WHERE Email IS NOT NULL))
SELECT CustomerID, Name, Email, PhoneNumber, Address, City, State, Country, ZipCode, PreviousCity FROM customer_dim
UNION ALL
SELECT (SELECT coalesce(max(CustomerID), 0) FROM customer_dim) + row_number() OVER (ORDER BY Email) AS CustomerID, Name, Email, PhoneNumber, Address, City, State, Country, ZipCode, PreviousCity
FROM n
