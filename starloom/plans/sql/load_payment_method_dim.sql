-- Payment dimension after adding each feed PaymentType it lacks: values from the smallest fitting line (NULLs last), new ids in key order.
WITH d AS (SELECT PaymentType AS PaymentType, Provider AS Provider FROM sales_feed WHERE PaymentType IS NOT NULL),
v AS (SELECT * FROM d WHERE coalesce(length(PaymentType) <= 50, true) AND coalesce(length(Provider) <= 50, true)),
p AS (SELECT *, row_number() OVER (PARTITION BY PaymentType ORDER BY Provider ASC NULLS LAST) AS rn FROM v),
n AS (SELECT * FROM p WHERE rn = 1 AND PaymentType NOT IN (SELECT PaymentType FROM payment_method_dim WHERE PaymentType IS NOT NULL))
SELECT PaymentMethodID, PaymentType, Provider FROM payment_method_dim
UNION ALL
SELECT (SELECT coalesce(max(PaymentMethodID), 0) FROM payment_method_dim) + row_number() OVER (ORDER BY PaymentType) AS PaymentMethodID, PaymentType, Provider
FROM n
