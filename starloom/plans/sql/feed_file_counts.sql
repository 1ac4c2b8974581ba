-- Lines, distinct line numbers and landing times of each daily feed file.
SELECT SourceFile, CAST(try_strptime(regexp_extract(SourceFile, '(\d{8})', 1), '%Y%m%d') AS DATE) AS business_day,
       count(*) AS rows, count(DISTINCT LineNo) AS distinct_lines, max(LineNo) AS max_line,
       min(IngestedAt) AS first_landed_at, max(IngestedAt) AS last_landed_at
FROM sales_feed GROUP BY SourceFile
