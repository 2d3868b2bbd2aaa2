-- Each call admitted or refused: the least admitting subscription, or why none admits.
-- A subscription covers a call of the same tenant and service (exact text) whose time
-- falls in its half-open period; it admits when the call's rows fit its cap.
SELECT
  c.call_id,
  c.tenant_id,
  c.service,
  COALESCE(BOOL_OR(s.subscription_id IS NOT NULL AND (s.max_batch_rows IS NULL OR c.n_rows <= s.max_batch_rows)), FALSE) AS entitled,
  MIN(CASE WHEN s.max_batch_rows IS NULL OR c.n_rows <= s.max_batch_rows THEN s.subscription_id END) AS subscription_id,
  CASE
    WHEN BOOL_OR(s.subscription_id IS NOT NULL AND (s.max_batch_rows IS NULL OR c.n_rows <= s.max_batch_rows)) THEN NULL
    WHEN COUNT(s.subscription_id) > 0 THEN 'over_cap'
    ELSE 'no_subscription'
  END AS reason
FROM service_calls c
LEFT JOIN subscriptions s
  ON s.tenant_id = c.tenant_id
 AND s.service = c.service
 AND s.valid_from <= c.requested_at
 AND (s.valid_to IS NULL OR c.requested_at < s.valid_to)
GROUP BY c.call_id, c.tenant_id, c.service
