-- Promotion dimension after adding each feed PromotionName it lacks: values from the smallest fitting line (NULLs last), new ids in key order.
WITH d AS (SELECT PromotionName AS PromotionName, TRY_CAST(regexp_replace(DiscountPercentage, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) AS DiscountPercentage, PromotionType AS PromotionType, coalesce(IsActivePromotion = 1, false) AS IsActivePromotion FROM sales_feed WHERE PromotionName IS NOT NULL),
v AS (SELECT * FROM d WHERE coalesce(length(PromotionName) <= 100, true) AND coalesce(length(PromotionType) <= 50, true)),
p AS (SELECT *, row_number() OVER (PARTITION BY PromotionName ORDER BY DiscountPercentage ASC NULLS LAST, PromotionType ASC NULLS LAST, IsActivePromotion ASC NULLS LAST) AS rn FROM v),
n AS (SELECT * FROM p WHERE rn = 1 AND PromotionName NOT IN (SELECT PromotionName FROM promotion_dim WHERE PromotionName IS NOT NULL))
SELECT PromotionID, PromotionName, DiscountPercentage, PromotionType, IsActivePromotion FROM promotion_dim
UNION ALL
SELECT (SELECT coalesce(max(PromotionID), 0) FROM promotion_dim) + row_number() OVER (ORDER BY PromotionName) AS PromotionID, PromotionName, DiscountPercentage, PromotionType, IsActivePromotion
FROM n
