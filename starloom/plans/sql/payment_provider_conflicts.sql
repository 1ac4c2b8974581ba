-- Payment types seen with several providers, or with a provider other than the stored one.
WITH t AS (
  SELECT PaymentType, list_sort(list(DISTINCT Provider) FILTER (WHERE Provider IS NOT NULL)) AS feed_providers,
         count(*) AS lines
  FROM sales_feed WHERE PaymentType IS NOT NULL GROUP BY 1)
SELECT t.PaymentType, coalesce(t.feed_providers, []) AS feed_providers, pm.Provider AS stored_provider, t.lines
FROM t LEFT JOIN payment_method_dim pm ON t.PaymentType = pm.PaymentType
WHERE len(coalesce(t.feed_providers, [])) > 1
   OR (pm.Provider IS NOT NULL AND len(list_filter(coalesce(t.feed_providers, []), lambda x: x <> pm.Provider)) > 0)
