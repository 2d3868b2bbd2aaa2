-- Calls, rows and admitted calls per tenant, service (NULL its own group) and batch.
WITH admitted AS (
  SELECT
    c.call_id,
    BOOL_OR(s.subscription_id IS NOT NULL AND (s.max_batch_rows IS NULL OR c.n_rows <= s.max_batch_rows)) AS ok
  FROM service_calls c
  LEFT JOIN subscriptions s
    ON s.tenant_id = c.tenant_id
   AND s.service = c.service
   AND s.valid_from <= c.requested_at
   AND (s.valid_to IS NULL OR c.requested_at < s.valid_to)
  GROUP BY c.call_id
)
SELECT
  c.tenant_id,
  c.service,
  c.batch_id,
  COUNT(*) AS calls,
  SUM(c.n_rows) AS total_rows,
  SUM(CASE WHEN a.ok THEN 1 ELSE 0 END) AS entitled_calls
FROM service_calls c
JOIN admitted a ON a.call_id = c.call_id
GROUP BY c.tenant_id, c.service, c.batch_id
