-- Each personal-data request with its effective customer and the gate's outcome, taking the
-- session state left by the latest earlier lookup (lookups replayed with a recursive fold).
WITH RECURSIVE l AS (
  SELECT DISTINCT session_id, seq, COALESCE(customer_id, '') AS lookup_id FROM session_events WHERE kind = 'lookup'
), k AS (
  SELECT l.*, c.customer_id IS NOT NULL AS known,
         ROW_NUMBER() OVER (PARTITION BY l.session_id ORDER BY l.seq) AS rn
  FROM l LEFT JOIN customers c ON c.customer_id = l.lookup_id
), fold AS (
  SELECT session_id, seq, rn, CASE WHEN known THEN lookup_id END AS state FROM k WHERE rn = 1
  UNION ALL
  SELECT k.session_id, k.seq, k.rn,
         CASE WHEN f.state IS NULL THEN CASE WHEN k.known THEN k.lookup_id END
              WHEN k.lookup_id = f.state THEN f.state
              ELSE NULL END
  FROM fold f JOIN k ON k.session_id = f.session_id AND k.rn = f.rn + 1
), r AS (
  SELECT DISTINCT session_id, seq, COALESCE(customer_id, '') AS requested_id FROM session_events WHERE kind = 'request'
), state_at AS (
  SELECT r.*, (SELECT f.state FROM fold f WHERE f.session_id = r.session_id AND f.seq < r.seq
               ORDER BY f.seq DESC LIMIT 1) AS state
  FROM r
), e AS (
  SELECT *, CASE WHEN requested_id <> '' THEN requested_id ELSE state END AS effective_id FROM state_at
)
SELECT session_id, seq, requested_id, effective_id,
       CASE WHEN effective_id IS NULL THEN 'no_id' WHEN state IS NULL THEN 'not_verified' ELSE 'allowed' END AS outcome,
       (effective_id IS NOT NULL AND state IS NOT NULL AND requested_id <> '' AND requested_id <> state) AS id_mismatch
FROM e
