-- Feed lines dated before the opening date of their store on the same line.
SELECT DISTINCT SourceFile, LineNo, IngestedAt, StoreName, PurchaseDate, OpeningDate,
       CAST(date_diff('day', PurchaseDate, OpeningDate) AS INT) AS days_before
FROM sales_feed WHERE PurchaseDate < OpeningDate
