-- Every customer and catalogue product: already held, age gate, current-account prerequisite, refusal.
WITH h AS (
  SELECT customer_id, list(lower(product_type)) FILTER (WHERE product_type IS NOT NULL) AS holdings
  FROM accounts WHERE customer_id IS NOT NULL GROUP BY 1
), al AS (
  SELECT * FROM (VALUES
    ('current_account', ['current account', 'premier current account', 'student current account']),
    ('cash_isa', ['cash isa']),
    ('stocks_isa', ['stocks & shares isa', 'stocks and shares isa']),
    ('lifetime_isa', ['lifetime isa']),
    ('junior_isa', ['junior isa']),
    ('fixed_bond', ['fixed-rate bond', 'fixed rate bond']),
    ('regular_saver', ['regular saver']),
    ('mortgage', ['mortgage']),
    ('help_to_save', ['help to save']),
    ('insurance', ['home insurance', 'buildings insurance', 'contents insurance'])) AS t(product_type, aliases)
), p AS (
  SELECT bp.*, COALESCE(al.aliases, [replace(bp.product_type, '_', ' ')]) AS aliases
  FROM bank_products bp LEFT JOIN al ON al.product_type = bp.product_type
), pairs AS (
  SELECT c.customer_id, c.age, p.product_id, p.min_age, p.max_age, p.requires_current_account, p.aliases,
         COALESCE(h.holdings, []::VARCHAR[]) AS holdings
  FROM customers c CROSS JOIN p LEFT JOIN h ON h.customer_id = c.customer_id
), flags AS (
  SELECT customer_id, product_id,
         EXISTS (SELECT 1 FROM unnest(holdings) AS x(hh), unnest(aliases) AS y(a) WHERE contains(hh, a)) AS held,
         (age IS NOT NULL AND (min_age IS NULL OR age >= min_age) AND (max_age IS NULL OR age <= max_age)) AS age_ok,
         (NOT COALESCE(requires_current_account, false)
          OR EXISTS (SELECT 1 FROM unnest(holdings) AS x(hh) WHERE contains(hh, 'current'))) AS current_ok
  FROM pairs
)
SELECT customer_id, product_id, held, age_ok, current_ok,
       CASE WHEN NOT age_ok THEN 'age' WHEN NOT current_ok THEN 'needs_current_account' END AS refusal
FROM flags
