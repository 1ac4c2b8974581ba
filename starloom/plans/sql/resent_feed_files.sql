-- Daily files with lines that landed again at a later time.
WITH l AS (
  SELECT SourceFile, LineNo, count(DISTINCT IngestedAt) AS landings
  FROM sales_feed GROUP BY 1, 2),
f AS (SELECT SourceFile, min(IngestedAt) AS first_landed_at, max(IngestedAt) AS last_landed_at
      FROM sales_feed GROUP BY 1)
SELECT l.SourceFile, CAST(sum(CASE WHEN landings > 1 THEN 1 ELSE 0 END) AS BIGINT) AS resent_lines,
       max(landings) AS landings, any_value(f.first_landed_at) AS first_landed_at,
       any_value(f.last_landed_at) AS last_landed_at
FROM l JOIN f USING (SourceFile)
GROUP BY l.SourceFile
HAVING sum(CASE WHEN landings > 1 THEN 1 ELSE 0 END) > 0
