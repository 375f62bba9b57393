-- Per customer: 90-day mortgage payments as a percentage of credits, total debt and the points.
WITH f AS (
  SELECT a.customer_id,
         SUM(CASE WHEN CAST(l.amount AS DECIMAL(18,2)) > 0 THEN CAST(l.amount AS DECIMAL(18,2)) ELSE 0 END) AS inc,
         SUM(CASE WHEN CAST(l.amount AS DECIMAL(18,2)) < 0 AND l.category = 'Housing'
                       AND lower(l.description) LIKE '%mortgage%' THEN -CAST(l.amount AS DECIMAL(18,2)) ELSE 0 END) AS pay
  FROM ledger_entries l JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-10-02' AND DATE '2024-12-31'
  GROUP BY 1
), d AS (
  SELECT customer_id, SUM(-CAST(balance AS DECIMAL(18,2))) AS debt
  FROM accounts WHERE customer_id IS NOT NULL AND balance < 0 GROUP BY 1
), j AS (
  SELECT c.customer_id, COALESCE(inc, 0) AS inc, COALESCE(pay, 0) AS pay, COALESCE(debt, 0) AS debt
  FROM customers c LEFT JOIN f USING (customer_id) LEFT JOIN d USING (customer_id)
)
SELECT customer_id,
       CASE WHEN inc > 0 THEN CAST(pay AS DOUBLE) / CAST(inc AS DOUBLE) * 100 END AS debt_pct,
       CAST(debt AS DECIMAL(18,2)) AS total_debt,
       CAST(CASE WHEN inc = 0 THEN 12 WHEN debt = 0 AND pay = 0 THEN 25
                 WHEN pay * 100 <= inc * 15 THEN 22 WHEN pay * 100 <= inc * 28 THEN 16
                 WHEN pay * 100 <= inc * 43 THEN 8 ELSE 2 END AS INTEGER) AS points
FROM j
