-- Date dimension after adding each feed purchase date it lacks, with names, quarter, year and observed holidays.
WITH years AS (SELECT CAST(range AS INT) AS y FROM range(2020, 2028)),
fixed AS (
  SELECT make_date(y, m, d) AS day
  FROM years, (VALUES (1, 1, 0), (6, 19, 2021), (7, 4, 0), (11, 11, 0), (12, 25, 0)) t(m, d, since)
  WHERE y >= since),
observed AS (
  SELECT CASE dayofweek(day) WHEN 6 THEN day - INTERVAL 1 DAY WHEN 0 THEN day + INTERVAL 1 DAY
              ELSE day END AS day FROM fixed),
firsts AS (
  SELECT make_date(y, m, 1) AS first, dow, nth FROM years,
         (VALUES (1, 1, 3), (2, 1, 3), (9, 1, 1), (10, 1, 2), (11, 4, 4)) t(m, dow, nth)),
floating AS (
  SELECT first + INTERVAL ((dow - dayofweek(first) + 7) % 7 + 7 * (nth - 1)) DAY AS day FROM firsts
  UNION ALL
  SELECT make_date(y, 5, 31) - INTERVAL ((dayofweek(make_date(y, 5, 31)) - 1 + 7) % 7) DAY FROM years),
holidays AS (
  SELECT DISTINCT CAST(day AS DATE) AS day FROM (SELECT day FROM observed UNION ALL SELECT day FROM floating)
  WHERE year(day) BETWEEN 2021 AND 2026),
n AS (SELECT DISTINCT PurchaseDate AS Date FROM sales_feed
      WHERE PurchaseDate IS NOT NULL AND PurchaseDate NOT IN (SELECT Date FROM date_dim WHERE Date IS NOT NULL))
SELECT TimeID, Date, DayOfWeek, Month, Quarter, Year, IsHoliday FROM date_dim
UNION ALL
SELECT (SELECT coalesce(max(TimeID), 0) FROM date_dim) + row_number() OVER (ORDER BY Date) AS TimeID, Date,
       dayname(Date) AS DayOfWeek, monthname(Date) AS Month, CAST(quarter(Date) AS VARCHAR) AS Quarter,
       CAST(year(Date) AS INT) AS Year, Date IN (SELECT day FROM holidays) AS IsHoliday
FROM n
