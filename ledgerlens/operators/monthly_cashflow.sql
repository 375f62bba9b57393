-- Per customer: 90-day income, expenses, savings credits and mortgage payments, their thirds,
-- the savings rate and whether any entry is in a childcare category.
WITH e AS (
  SELECT a.customer_id, CAST(l.amount AS DECIMAL(18,2)) AS amt, l.category, l.description
  FROM ledger_entries l JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-10-02' AND DATE '2024-12-31'
), s AS (
  SELECT customer_id,
         SUM(CASE WHEN amt > 0 THEN amt ELSE 0 END) AS inc,
         SUM(CASE WHEN amt < 0 THEN -amt ELSE 0 END) AS exp,
         SUM(CASE WHEN amt > 0 AND category = 'Savings' THEN amt ELSE 0 END) AS sav,
         SUM(CASE WHEN amt < 0 AND category = 'Housing' AND lower(description) LIKE '%mortgage%' THEN -amt ELSE 0 END) AS debt,
         bool_or(COALESCE(lower(category) LIKE '%childcare%', false)) AS care
  FROM e GROUP BY customer_id
)
SELECT c.customer_id,
       CAST(COALESCE(inc, 0) AS DECIMAL(18,2)) AS income_90d,
       CAST(COALESCE(exp, 0) AS DECIMAL(18,2)) AS expenses_90d,
       CAST(COALESCE(sav, 0) AS DECIMAL(18,2)) AS savings_90d,
       CAST(COALESCE(debt, 0) AS DECIMAL(18,2)) AS debt_payments_90d,
       CAST(COALESCE(inc, 0) AS DOUBLE) / 3 AS monthly_income,
       CAST(COALESCE(exp, 0) AS DOUBLE) / 3 AS monthly_expenses,
       CAST(COALESCE(sav, 0) AS DOUBLE) / 3 AS monthly_savings,
       CAST(COALESCE(debt, 0) AS DOUBLE) / 3 AS monthly_debt_payments,
       CASE WHEN COALESCE(inc, 0) > 0 THEN CAST(sav AS DOUBLE) / CAST(inc AS DOUBLE) ELSE 0.0 END AS savings_rate,
       COALESCE(care, false) AS has_childcare
FROM customers c LEFT JOIN s USING (customer_id)
