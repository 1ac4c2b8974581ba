-- Sales and discounts per promotion type and active flag; facts without a promotion form one group.
WITH g AS (
  SELECT p.PromotionType, p.IsActivePromotion, count(*) AS sales,
         CAST(sum(f.QuantitySold) AS BIGINT) AS quantity,
         CAST(sum(f.TotalSales) AS DECIMAL(20,2)) AS total_sales,
         CAST(sum(f.DiscountAmount) AS DECIMAL(20,2)) AS discount_amount,
         CAST(sum(f.NetSales) AS DECIMAL(20,2)) AS net_sales
  FROM sales_fact f LEFT JOIN promotion_dim p ON f.PromotionID = p.PromotionID
  GROUP BY 1, 2)
SELECT *, CASE WHEN total_sales <> 0 THEN CAST(discount_amount AS DOUBLE) / CAST(total_sales AS DOUBLE) END
          AS discount_share
FROM g
