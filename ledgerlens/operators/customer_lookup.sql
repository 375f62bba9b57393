-- Every distinct id typed into a lookup, trimmed and upper-cased, resolved against customers.
WITH t AS (
  SELECT DISTINCT customer_id AS typed_id FROM session_events
  WHERE kind = 'lookup' AND customer_id IS NOT NULL
), m AS (
  SELECT typed_id, upper(regexp_replace(typed_id, '^\s+|\s+$', '', 'g')) AS matched_id FROM t
)
SELECT m.typed_id, m.matched_id, (c.customer_id IS NOT NULL AND m.matched_id <> '') AS found,
       c.name, c.dob, c.postcode
FROM m LEFT JOIN customers c ON c.customer_id = m.matched_id
