-- Fired product gaps per customer, numbered by rule.
WITH h AS (
  SELECT customer_id,
         bool_or(t LIKE '%savings%' OR t LIKE '%isa%' OR t LIKE '%bond%') AS sav,
         bool_or(t LIKE '%isa%') AS isa,
         bool_or(t LIKE '%cash isa%') AS cash_isa,
         bool_or(t LIKE '%stocks%' OR t LIKE '%shares%') AS inv,
         bool_or(t LIKE '%lifetime%') AS lisa,
         bool_or(t LIKE '%mortgage%') AS mort,
         bool_or(t LIKE '%insurance%' OR t LIKE '%protection%') AS prot
  FROM (SELECT customer_id, lower(product_type) AS t FROM accounts
        WHERE customer_id IS NOT NULL AND product_type IS NOT NULL)
  GROUP BY 1
), c AS (
  SELECT customers.customer_id, age, COALESCE(sav, false) AS sav, COALESCE(isa, false) AS isa,
         COALESCE(cash_isa, false) AS cash_isa, COALESCE(inv, false) AS inv, COALESCE(lisa, false) AS lisa,
         COALESCE(mort, false) AS mort, COALESCE(prot, false) AS prot
  FROM customers LEFT JOIN h USING (customer_id)
)
SELECT customer_id, 1 AS gap_no, 'no_savings' AS gap FROM c WHERE NOT sav
UNION ALL SELECT customer_id, 2, 'no_isa' FROM c WHERE NOT isa
UNION ALL SELECT customer_id, 3, 'no_cash_isa' FROM c WHERE isa AND NOT cash_isa
UNION ALL SELECT customer_id, 4, 'no_investments' FROM c WHERE NOT inv AND age < 50
UNION ALL SELECT customer_id, 5, 'no_lifetime_isa' FROM c WHERE NOT lisa AND age BETWEEN 18 AND 39
UNION ALL SELECT customer_id, 6, 'no_protection' FROM c WHERE mort AND NOT prot
