-- Current metadata per (session, key): the write with the highest seq wins.
WITH w AS (
  SELECT DISTINCT session_id, seq, meta_key, meta_value FROM session_events
  WHERE kind = 'meta' AND meta_key IS NOT NULL
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY session_id, meta_key ORDER BY seq DESC) AS rn FROM w
)
SELECT session_id, meta_key, meta_value, seq AS last_seq FROM r WHERE rn = 1
