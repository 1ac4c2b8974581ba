-- Per promotion type, stored one-unit discounts against discounting the whole line.
SELECT p.PromotionType, count(*) AS sales,
       CAST(sum(round(pd.Price * p.DiscountPercentage * 0.01, 2)) AS DECIMAL(30,2)) AS unit_discount,
       CAST(sum(round(pd.Price * f.QuantitySold * p.DiscountPercentage * 0.01, 2)) AS DECIMAL(30,2)) AS line_discount
FROM sales_fact f
JOIN product_dim pd ON f.ProductID = pd.ProductID
JOIN promotion_dim p ON f.PromotionID = p.PromotionID
WHERE pd.Price IS NOT NULL AND p.DiscountPercentage IS NOT NULL AND f.QuantitySold IS NOT NULL
GROUP BY 1
