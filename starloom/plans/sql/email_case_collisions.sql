-- Normalised emails covering two or more exact emails across the feed and the customer table.
WITH e AS (
  SELECT Email, count(*) AS lines, 0 AS in_dim FROM sales_feed WHERE Email IS NOT NULL GROUP BY 1
  UNION ALL SELECT Email, 0, 1 FROM customer_dim WHERE Email IS NOT NULL),
per AS (SELECT Email, sum(lines) AS lines, max(in_dim) AS in_dim FROM e GROUP BY 1)
SELECT lower(regexp_replace(Email, '^\s+|\s+$', '', 'g')) AS normalized_email, count(*) AS variants,
       CAST(sum(lines) AS BIGINT) AS feed_lines, CAST(sum(in_dim) AS BIGINT) AS in_dimension
FROM per GROUP BY 1 HAVING count(*) >= 2
