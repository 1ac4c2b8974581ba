-- Store dimension after adding each feed StoreName it lacks: values from the smallest fitting line (NULLs last), new ids in key order.
WITH d AS (SELECT StoreName AS StoreName, StoreLocation AS StoreLocation, StoreType AS StoreType, OpeningDate AS OpeningDate, ManagerName AS ManagerName FROM sales_feed WHERE StoreName IS NOT NULL),
v AS (SELECT * FROM d WHERE coalesce(length(StoreName) <= 50, true) AND coalesce(length(StoreLocation) <= 100, true) AND coalesce(length(StoreType) <= 50, true) AND coalesce(length(ManagerName) <= 50, true)),
p AS (SELECT *, row_number() OVER (PARTITION BY StoreName ORDER BY StoreLocation ASC NULLS LAST, StoreType ASC NULLS LAST, OpeningDate ASC NULLS LAST, ManagerName ASC NULLS LAST) AS rn FROM v),
n AS (SELECT * FROM p WHERE rn = 1 AND StoreName NOT IN (SELECT StoreName FROM store_dim WHERE StoreName IS NOT NULL))
SELECT StoreID, StoreName, StoreLocation, StoreType, OpeningDate, ManagerName FROM store_dim
UNION ALL
SELECT (SELECT coalesce(max(StoreID), 0) FROM store_dim) + row_number() OVER (ORDER BY StoreName) AS StoreID, StoreName, StoreLocation, StoreType, OpeningDate, ManagerName
FROM n
