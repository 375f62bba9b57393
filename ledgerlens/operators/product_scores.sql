-- Relevance score of every catalogue product for every customer, after the age and prerequisite gates.
WITH f AS (
  SELECT a.customer_id,
         SUM(CASE WHEN CAST(l.amount AS DECIMAL(18,2)) > 0 THEN CAST(l.amount AS DECIMAL(18,2)) ELSE 0 END) AS inc,
         bool_or(COALESCE(lower(l.category) LIKE '%childcare%', false)) AS care
  FROM ledger_entries l JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-10-02' AND DATE '2024-12-31'
  GROUP BY 1
), h AS (
  SELECT customer_id,
         SUM(CASE WHEN balance > 0 THEN CAST(balance AS DECIMAL(18,2)) ELSE 0 END) AS assets,
         list(lower(product_type)) FILTER (WHERE product_type IS NOT NULL) AS holdings
  FROM accounts WHERE customer_id IS NOT NULL GROUP BY 1
), cf AS (
  SELECT c.customer_id, c.age, c.income_band, COALESCE(inc, 0) * 4 AS annual0,
         COALESCE(assets, 0) AS assets, COALESCE(care, false) AS care,
         COALESCE(holdings, []::VARCHAR[]) AS holdings
  FROM customers c LEFT JOIN f USING (customer_id) LEFT JOIN h USING (customer_id)
), cf2 AS (
  SELECT *,
         CASE WHEN income_band = '75k_plus' THEN greatest(annual0, 76000)
              WHEN income_band = '40k_75k' THEN greatest(annual0, 40000) ELSE annual0 END AS annual,
         len(list_filter(holdings, lambda x: contains(x, 'current'))) > 0 AS cur,
         len(list_filter(holdings, lambda x: contains(x, 'mortgage'))) > 0 AS mort,
         len(list_filter(holdings, lambda x: contains(x, 'premier'))) > 0 AS has_premier,
         len(list_filter(holdings, lambda x: contains(x, 'savings'))) > 0 AS has_savings,
         (COALESCE(income_band = '75k_plus', false) OR assets >= 100000) AS pq
  FROM cf
), cf3 AS (
  SELECT *,
         CASE WHEN age IS NULL THEN NULL
              WHEN NOT cur THEN CASE WHEN age <= 24 THEN 'Student / Early Career' ELSE 'Young Professional' END
              WHEN age <= 24 THEN 'Student / Early Career'
              WHEN age <= 35 THEN CASE WHEN care THEN 'Young Family' ELSE 'Young Professional' END
              WHEN age <= 50 THEN CASE WHEN care THEN 'Young Family' ELSE 'Established Professional' END
              WHEN age <= 65 THEN 'Pre-Retirement'
              ELSE 'Retired' END AS stage
  FROM cf2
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
  SELECT cf3.*, p.product_id, p.name AS pname, p.product_type AS ptype, p.min_age, p.max_age,
         p.requires_current_account, CAST(COALESCE(p.min_balance, 0) AS DECIMAL(18,2)) AS min_bal,
         EXISTS (SELECT 1 FROM unnest(cf3.holdings) AS x(hh), unnest(p.aliases) AS y(a) WHERE contains(hh, a)) AS held
  FROM cf3 CROSS JOIN p
), gated AS (
  SELECT *,
         CASE WHEN NOT (age IS NOT NULL AND (min_age IS NULL OR age >= min_age) AND (max_age IS NULL OR age <= max_age))
              THEN 'age'
              WHEN COALESCE(requires_current_account, false) AND NOT cur THEN 'needs_current_account' END AS refusal
  FROM pairs
), scored AS (
  SELECT customer_id, product_id, ptype, refusal,
    CASE
      WHEN ptype = 'current_account' AND lower(pname) LIKE '%premier%' THEN CASE WHEN NOT pq OR has_premier THEN 0 ELSE 90 END
      WHEN ptype = 'current_account' AND lower(pname) LIKE '%student%' THEN CASE WHEN age > 25 OR held THEN 0 ELSE 70 END
      WHEN ptype = 'current_account' THEN CASE WHEN held OR pq THEN 0 ELSE 40 END
      WHEN ptype = 'mortgage' THEN CASE WHEN mort THEN 0
                                        WHEN stage IN ('Young Professional', 'Established Professional', 'Young Family') THEN 55
                                        ELSE 30 END
      WHEN ptype = 'help_to_save' THEN CASE WHEN COALESCE(income_band = 'under_25k', false) THEN 82 ELSE 0 END
      WHEN ptype = 'insurance' THEN CASE WHEN mort THEN 92 ELSE 35 END
      WHEN ptype = 'cash_isa' THEN CASE WHEN held THEN 0 ELSE 75 + CASE WHEN annual > 50000 THEN 10 ELSE 0 END
                                        + CASE WHEN stage IN ('Young Professional', 'Established Professional') THEN 10 ELSE 0 END END
      WHEN ptype = 'stocks_isa' THEN CASE WHEN held THEN 0 ELSE CASE WHEN age < 50 THEN 70 ELSE 45 END
                                        + CASE WHEN stage IN ('Young Professional', 'Established Professional', 'Young Family') THEN 15 ELSE 0 END END
      WHEN ptype = 'lifetime_isa' THEN CASE WHEN held OR age < 18 OR age > 39 THEN 0
                                          ELSE 85 + CASE WHEN NOT mort THEN 10 ELSE 0 END + CASE WHEN age >= 36 THEN 8 ELSE 0 END END
      WHEN ptype = 'junior_isa' THEN CASE WHEN NOT care OR held THEN 0 ELSE 88 END
      WHEN ptype = 'fixed_bond' THEN CASE WHEN held OR assets < min_bal THEN 0
                                          WHEN stage IN ('Pre-Retirement', 'Retired') THEN 80
                                          WHEN assets > 20000 THEN 65 ELSE 40 END
      WHEN ptype = 'easy_access_savings' THEN CASE WHEN has_savings THEN 0
                                          ELSE 60 + CASE WHEN stage IN ('Young Professional', 'Student / Early Career') THEN 10 ELSE 0 END END
      WHEN ptype = 'regular_saver' THEN CASE WHEN NOT cur OR held THEN 0 ELSE 78 END
      ELSE 0 END AS raw_score
  FROM gated
)
SELECT customer_id, product_id, refusal,
       CAST(CASE WHEN refusal IS NOT NULL THEN 0 ELSE raw_score END AS INTEGER) AS score
FROM scored
