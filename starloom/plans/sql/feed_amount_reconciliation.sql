-- Lines whose stated total, discount or net disagree with the amounts recomputed from the line.
WITH t AS (
  SELECT SourceFile, LineNo, IngestedAt,
    TRY_CAST(regexp_replace(regexp_replace(Price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) AS price,
    TRY_CAST(regexp_replace(QuantitySold, '[^0-9]', '', 'g') AS INTEGER) AS qty,
    CASE WHEN PromotionName IS NULL THEN CAST(0 AS DECIMAL(5,2))
         ELSE TRY_CAST(regexp_replace(DiscountPercentage, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) END AS pct,
    TRY_CAST(regexp_replace(regexp_replace(TotalSales, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2))
      AS stated_total,
    TRY_CAST(regexp_replace(regexp_replace(DiscountAmount, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2))
      AS stated_discount,
    TRY_CAST(regexp_replace(regexp_replace(NetSales, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2))
      AS stated_net
  FROM sales_feed),
c AS (
  SELECT *, CAST(price * qty AS DECIMAL(38,2)) AS computed_total,
         CAST(round(CAST(price * qty AS DECIMAL(38,2)) * pct * 0.01, 2) AS DECIMAL(38,2)) AS computed_discount
  FROM t)
SELECT DISTINCT SourceFile, LineNo, IngestedAt, stated_total, computed_total, stated_discount, computed_discount,
       stated_net, CAST(computed_total - computed_discount AS DECIMAL(38,2)) AS computed_net
FROM c
WHERE stated_total IS NULL OR computed_total IS NULL OR stated_discount IS NULL OR computed_discount IS NULL
   OR stated_net IS NULL OR abs(stated_total - computed_total) > 0.01
   OR abs(stated_discount - computed_discount) > 0.01
   OR abs(stated_net - (computed_total - computed_discount)) > 0.01
