WITH first AS (SELECT min(regexp_extract(SourceFile, '([0-9]{8})', 1)) AS day FROM sales_feed),
l AS (
  SELECT PurchaseDate AS sale_date, CustomerID, ProductID, StoreID, PaymentMethodID, PromotionID, count(*) AS lines
  FROM sales_feed LEFT JOIN customer_dim c USING (Email) LEFT JOIN product_dim p USING (ProductName)
  LEFT JOIN store_dim s USING (StoreName) LEFT JOIN payment_method_dim m USING (PaymentType)
  LEFT JOIN promotion_dim o USING (PromotionName) GROUP BY ALL),
f AS (
  SELECT Date AS sale_date, CustomerID, ProductID, StoreID, PaymentMethodID, PromotionID, count(*) AS facts
  FROM sales_fact JOIN date_dim USING (TimeID) GROUP BY ALL)
SELECT coalesce(l.sale_date, f.sale_date) AS sale_date, coalesce(sum(lines), 0) AS feed_lines,
       coalesce(sum(facts), 0) AS facts, coalesce(sum(lines) FILTER (facts IS NULL), 0) AS lines_without_fact,
       coalesce(sum(greatest(facts - coalesce(lines, 0), 0)), 0) AS surplus_facts
FROM l FULL JOIN f ON l.sale_date = f.sale_date AND l.CustomerID IS NOT DISTINCT FROM f.CustomerID
  AND l.ProductID IS NOT DISTINCT FROM f.ProductID AND l.StoreID IS NOT DISTINCT FROM f.StoreID
  AND l.PaymentMethodID IS NOT DISTINCT FROM f.PaymentMethodID AND l.PromotionID IS NOT DISTINCT FROM f.PromotionID
WHERE coalesce(l.sale_date, f.sale_date) >= (SELECT strptime(day, '%Y%m%d') FROM first)
GROUP BY 1
