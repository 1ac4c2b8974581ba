-- Daily files that first landed after the day following their business day.
WITH f AS (
  SELECT SourceFile, CAST(try_strptime(regexp_extract(SourceFile, '(\d{8})', 1), '%Y%m%d') AS DATE) AS business_day,
         min(IngestedAt) AS first_landed_at
  FROM sales_feed GROUP BY 1, 2)
SELECT SourceFile, business_day, first_landed_at,
       CAST(date_diff('day', CAST(business_day + INTERVAL 1 DAY AS DATE), CAST(first_landed_at AS DATE)) AS INT)
         AS days_late
FROM f
WHERE CAST(first_landed_at AS DATE) > business_day + INTERVAL 1 DAY
