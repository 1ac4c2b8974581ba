-- Net sales over every combination of payment type and promotion type, with each alone and the total.
SELECT CASE grouping(pm.PaymentType, p.PromotionType) WHEN 0 THEN 'both' WHEN 1 THEN 'payment'
                                                      WHEN 2 THEN 'promotion' ELSE 'all' END AS "grouping",
       pm.PaymentType, p.PromotionType, count(*) AS sales, CAST(sum(f.NetSales) AS DECIMAL(20,2)) AS net_sales
FROM sales_fact f
LEFT JOIN payment_method_dim pm ON f.PaymentMethodID = pm.PaymentMethodID
LEFT JOIN promotion_dim p ON f.PromotionID = p.PromotionID
GROUP BY CUBE (pm.PaymentType, p.PromotionType)
