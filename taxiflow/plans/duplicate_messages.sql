-- Per tenant: rows, distinct envelopes, distinct payloads over the distinct envelopes,
-- and the replays and resends those counts imply.
WITH envelopes AS (
  SELECT split_part(topic, '.', 1) AS tenant_id, topic, "partition", "offset", COUNT(*) AS copies, ANY_VALUE(value) AS value
  FROM trip_messages
  GROUP BY ALL
)
SELECT
  tenant_id,
  SUM(copies) AS messages,
  COUNT(*) AS distinct_envelopes,
  COUNT(DISTINCT value) AS distinct_payloads,
  SUM(copies) - COUNT(*) AS replayed_envelopes,
  COUNT(*) - COUNT(DISTINCT value) AS resent_payloads
FROM envelopes
GROUP BY tenant_id
