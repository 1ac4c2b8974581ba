-- Emails grouped into likely persons: linked by equal normalised email or a shared phone key, transitively;
-- each cluster is named by its smallest email.
WITH RECURSIVE
rows AS (SELECT Email, PhoneNumber FROM sales_feed WHERE Email IS NOT NULL),
phones AS (
  SELECT Email, regexp_replace(regexp_replace(PhoneNumber, '[^0-9]', '', 'g'), '^001', '') AS digits FROM rows),
links AS (
  SELECT DISTINCT Email, 'e:' || lower(regexp_replace(Email, '^\s+|\s+$', '', 'g')) AS link FROM rows
  UNION
  SELECT DISTINCT Email, 'p:' || digits FROM phones WHERE length(digits) >= 7),
edges AS (
  SELECT Email AS a, link AS b FROM links
  UNION SELECT link, Email FROM links),
walk(start, node) AS (
  SELECT DISTINCT Email, Email FROM links
  UNION
  SELECT w.start, e.b FROM walk w JOIN edges e ON w.node = e.a),
reached AS (SELECT start, node FROM walk WHERE node IN (SELECT Email FROM links))
SELECT start AS Email, min(node) AS cluster_id, count(DISTINCT node) AS cluster_size
FROM reached GROUP BY start
