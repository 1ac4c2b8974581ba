-- Every feed line with prices, amounts, quantity, percent and active flag typed by the load rules.
SELECT SourceFile, LineNo, IngestedAt,
  TRY_CAST(regexp_replace(regexp_replace(Price, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) AS Price,
  TRY_CAST(regexp_replace(regexp_replace(PreviousPrice, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2))
    AS PreviousPrice,
  TRY_CAST(regexp_replace(regexp_replace(TotalSales, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2))
    AS TotalSales,
  TRY_CAST(regexp_replace(regexp_replace(DiscountAmount, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2))
    AS DiscountAmount,
  TRY_CAST(regexp_replace(regexp_replace(NetSales, '[$,]', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(10,2))
    AS NetSales,
  TRY_CAST(regexp_replace(QuantitySold, '[^0-9]', '', 'g') AS INTEGER) AS QuantitySold,
  TRY_CAST(regexp_replace(DiscountPercentage, '^\s+|\s+$', '', 'g') AS DECIMAL(5,2)) AS DiscountPercentage,
  coalesce(IsActivePromotion = 1, false) AS IsActivePromotion
FROM sales_feed
