-- Ordered action plan per customer from the five wellbeing triggers, with the two-item default.
WITH f AS (
  SELECT a.customer_id,
         SUM(CASE WHEN amt > 0 THEN amt ELSE 0 END) AS inc,
         SUM(CASE WHEN amt < 0 THEN -amt ELSE 0 END) AS exp,
         SUM(CASE WHEN amt > 0 AND l.category = 'Savings' THEN amt ELSE 0 END) AS sav,
         SUM(CASE WHEN amt < 0 AND l.category = 'Housing' AND lower(l.description) LIKE '%mortgage%'
                  THEN -amt ELSE 0 END) AS pay
  FROM (SELECT *, CAST(amount AS DECIMAL(18,2)) AS amt FROM ledger_entries) l
  JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-10-02' AND DATE '2024-12-31'
  GROUP BY 1
), pos AS (
  SELECT customer_id,
         SUM(CASE WHEN bal < 0 THEN -bal ELSE 0 END) AS debt,
         SUM(CASE WHEN bal > 0 AND (t LIKE '%savings%' OR t LIKE '%current%' OR t LIKE '%isa%') THEN bal ELSE 0 END) AS acc,
         bool_or(COALESCE(t LIKE '%isa%', false)) AS isa
  FROM (SELECT customer_id, CAST(balance AS DECIMAL(18,2)) AS bal, lower(product_type) AS t FROM accounts)
  WHERE customer_id IS NOT NULL GROUP BY 1
), lines AS (
  SELECT DISTINCT customer_id, category, CAST(monthly_budget_gbp AS DECIMAL(18,2)) AS budget
  FROM budgets WHERE customer_id IS NOT NULL AND category IS NOT NULL AND monthly_budget_gbp IS NOT NULL
), act AS (
  SELECT a.customer_id, l.category, SUM(-CAST(l.amount AS DECIMAL(18,2))) AS actual
  FROM ledger_entries l JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL AND l.amount < 0 AND l.category IS NOT NULL AND l.category <> 'Savings'
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
  GROUP BY 1, 2
), bs AS (
  SELECT lines.customer_id, COUNT(*) FILTER (WHERE COALESCE(actual, 0) - budget > 0) AS over_n
  FROM lines LEFT JOIN act ON act.customer_id = lines.customer_id AND act.category = lines.category
  GROUP BY 1
), p AS (
  SELECT c.customer_id, COALESCE(inc, 0) AS inc, COALESCE(pay, 0) AS pay, COALESCE(debt, 0) AS debt,
         COALESCE(isa, false) AS isa,
         CASE WHEN COALESCE(exp, 0) = 0 THEN 12 WHEN COALESCE(acc, 0) * 3 >= 6 * exp THEN 25
              WHEN COALESCE(acc, 0) * 3 >= 3 * exp THEN 20 WHEN COALESCE(acc, 0) * 3 >= exp THEN 10 ELSE 3 END AS e_pts,
         CASE WHEN COALESCE(inc, 0) = 0 THEN 12 WHEN sav * 100 >= inc * 20 THEN 25 WHEN sav * 100 >= inc * 10 THEN 18
              WHEN sav * 100 >= inc * 5 THEN 10 ELSE 3 END AS s_pts,
         CASE WHEN bs.customer_id IS NULL THEN 12 WHEN over_n = 0 THEN 25 WHEN over_n = 1 THEN 18
              WHEN over_n = 2 THEN 12 ELSE 5 END AS b_pts
  FROM customers c LEFT JOIN f USING (customer_id) LEFT JOIN pos USING (customer_id)
  LEFT JOIN bs ON bs.customer_id = c.customer_id
), fired AS (
  SELECT customer_id, 1 AS k, 'build_emergency_fund' AS action FROM p WHERE e_pts < 15
  UNION ALL SELECT customer_id, 2, 'increase_savings' FROM p WHERE s_pts < 15
  UNION ALL SELECT customer_id, 3, 'review_budget' FROM p WHERE b_pts < 15
  UNION ALL SELECT customer_id, 4, 'open_isa' FROM p WHERE NOT isa
  UNION ALL SELECT customer_id, 5, 'reduce_debt' FROM p WHERE debt > 0 AND pay * 100 > greatest(inc, 3) * 28
), all_rows AS (
  SELECT customer_id, k, action FROM fired
  UNION ALL SELECT customer_id, 6, 'start_investing' FROM p WHERE customer_id NOT IN (SELECT customer_id FROM fired)
  UNION ALL SELECT customer_id, 7, 'use_isa_allowance' FROM p WHERE customer_id NOT IN (SELECT customer_id FROM fired)
)
SELECT customer_id, CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY k) AS INTEGER) AS action_no, action
FROM all_rows
