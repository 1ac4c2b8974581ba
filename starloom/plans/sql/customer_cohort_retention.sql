-- Customers per first-purchase month and how many of them buy in each later month.
WITH m AS (
  SELECT DISTINCT f.CustomerID, CAST(date_trunc('month', d.Date) AS DATE) AS month
  FROM sales_fact f JOIN date_dim d ON f.TimeID = d.TimeID WHERE f.CustomerID IS NOT NULL),
c AS (SELECT CustomerID, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INT) AS months_since,
         count(*) AS active_customers
  FROM m JOIN c USING (CustomerID) GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since, a.active_customers, s.cohort_size,
       CAST(a.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM a JOIN s USING (cohort_month)
