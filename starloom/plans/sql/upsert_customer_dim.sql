-- Customer dimension after taking each feed customer's latest fitting line; ids kept, new ids in Email order.
WITH d AS (SELECT PurchaseDate, IngestedAt, SourceFile, LineNo, concat_ws(' ', FirstName, LastName) AS Name, Email AS Email, PhoneNumber AS PhoneNumber, Address AS Address, City AS City, State AS State, Country AS Country, ZipCode AS ZipCode, PreviousCity AS PreviousCity FROM sales_feed WHERE Email IS NOT NULL),
v AS (SELECT * FROM d WHERE coalesce(length(Name) <= 100, true) AND coalesce(length(Email) <= 100, true) AND coalesce(length(PhoneNumber) <= 100, true) AND coalesce(length(Address) <= 255, true) AND coalesce(length(City) <= 100, true) AND coalesce(length(State) <= 100, true) AND coalesce(length(Country) <= 100, true) AND coalesce(length(ZipCode) <= 20, true) AND coalesce(length(PreviousCity) <= 100, true)),
l AS (SELECT *, row_number() OVER (PARTITION BY Email ORDER BY PurchaseDate DESC NULLS LAST, IngestedAt DESC NULLS LAST, SourceFile DESC NULLS LAST, LineNo DESC NULLS LAST, Name DESC NULLS LAST, PhoneNumber DESC NULLS LAST, Address DESC NULLS LAST, City DESC NULLS LAST, State DESC NULLS LAST, Country DESC NULLS LAST, ZipCode DESC NULLS LAST, PreviousCity DESC NULLS LAST) AS rn FROM v),
latest AS (SELECT Name, Email, PhoneNumber, Address, City, State, Country, ZipCode, PreviousCity FROM l WHERE rn = 1)
SELECT t.CustomerID, t.Name, t.Email, t.PhoneNumber, t.Address, t.City, t.State, t.Country, t.ZipCode, t.PreviousCity FROM customer_dim t WHERE t.Email NOT IN (SELECT Email FROM latest)
UNION ALL
SELECT t.CustomerID, x.Name, x.Email, x.PhoneNumber, x.Address, x.City, x.State, x.Country, x.ZipCode, x.PreviousCity FROM customer_dim t JOIN latest x ON t.Email = x.Email
UNION ALL
SELECT (SELECT coalesce(max(CustomerID), 0) FROM customer_dim) + row_number() OVER (ORDER BY x.Email) AS CustomerID,
       x.Name, x.Email, x.PhoneNumber, x.Address, x.City, x.State, x.Country, x.ZipCode, x.PreviousCity
FROM latest x WHERE x.Email NOT IN (SELECT Email FROM customer_dim WHERE Email IS NOT NULL)
