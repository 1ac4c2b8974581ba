WITH f AS (
  SELECT strptime(regexp_extract(SourceFile, '([0-9]{8})', 1), '%Y%m%d')::DATE AS business_day, * FROM sales_feed),
cells AS (
  UNPIVOT (SELECT business_day, (coalesce(trim(CAST(COLUMNS(* EXCLUDE (business_day, SourceFile, LineNo, IngestedAt))
                                                    AS VARCHAR), E' \t\n\r\f\x0b'), '') = '')::INT FROM f)
  ON COLUMNS(* EXCLUDE business_day) INTO NAME measure VALUE n),
counts AS (
  SELECT business_day, measure, sum(n) AS n FROM cells GROUP BY ALL
  UNION ALL SELECT business_day, 'lines', count(*) FROM f GROUP BY ALL),
days AS (
  SELECT unnest(generate_series(min(business_day), max(business_day), INTERVAL 1 DAY))::DATE AS business_day FROM f),
filled AS (
  SELECT d.business_day, m.measure, coalesce(c.n, 0) AS n
  FROM days d CROSS JOIN (SELECT DISTINCT measure FROM counts) m LEFT JOIN counts c USING (business_day, measure)),
compared AS (
  SELECT *, sum(n) OVER w AS past, row_number() OVER (PARTITION BY measure ORDER BY business_day) AS day_no
  FROM filled WINDOW w AS (PARTITION BY measure ORDER BY business_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
volume AS (SELECT * FROM compared WHERE measure = 'lines')
SELECT business_day, measure, n::DOUBLE AS value, past / 28.0::DOUBLE AS usual
FROM volume WHERE day_no > 28 AND (56 * n < past OR 14 * n > past)
UNION ALL
SELECT c.business_day, c.measure, c.n::DOUBLE / v.n, c.past::DOUBLE / v.past
FROM compared c JOIN volume v USING (business_day)
WHERE c.measure <> 'lines' AND c.day_no > 28 AND v.n > 0 AND v.past > 0
  AND 10 * (c.n * v.past - c.past * v.n) > v.n * v.past
