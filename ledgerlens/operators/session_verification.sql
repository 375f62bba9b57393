-- Each session's identity lookups replayed in seq order with a recursive fold: the outcome of
-- every lookup and the verified customer after it.
WITH RECURSIVE l AS (
  SELECT DISTINCT session_id, seq, COALESCE(customer_id, '') AS lookup_id FROM session_events WHERE kind = 'lookup'
), k AS (
  SELECT l.*, c.customer_id IS NOT NULL AS known,
         ROW_NUMBER() OVER (PARTITION BY l.session_id ORDER BY l.seq) AS rn
  FROM l LEFT JOIN customers c ON c.customer_id = l.lookup_id
), fold AS (
  SELECT session_id, seq, rn, lookup_id,
         CASE WHEN known THEN 'verified' ELSE 'not_found' END AS outcome,
         CASE WHEN known THEN lookup_id END AS state
  FROM k WHERE rn = 1
  UNION ALL
  SELECT k.session_id, k.seq, k.rn, k.lookup_id,
         CASE WHEN f.state IS NULL THEN CASE WHEN k.known THEN 'verified' ELSE 'not_found' END
              WHEN k.lookup_id = f.state THEN 'unchanged'
              ELSE 'reset' END,
         CASE WHEN f.state IS NULL THEN CASE WHEN k.known THEN k.lookup_id END
              WHEN k.lookup_id = f.state THEN f.state
              ELSE NULL END
  FROM fold f JOIN k ON k.session_id = f.session_id AND k.rn = f.rn + 1
)
SELECT session_id, seq, lookup_id, outcome, state IS NOT NULL AS verified, state AS verified_customer_id FROM fold
