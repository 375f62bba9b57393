-- Per customer with 30-day entries: income, expenses, net and surplus or deficit.
WITH e AS (
  SELECT a.customer_id, CAST(l.amount AS DECIMAL(18,2)) AS amt
  FROM ledger_entries l JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL AND l.amount IS NOT NULL
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
), s AS (
  SELECT customer_id,
         CAST(SUM(CASE WHEN amt > 0 THEN amt ELSE 0 END) AS DECIMAL(18,2)) AS income,
         CAST(SUM(CASE WHEN amt < 0 THEN -amt ELSE 0 END) AS DECIMAL(18,2)) AS expenses
  FROM e GROUP BY customer_id
)
SELECT customer_id, income, expenses, CAST(income - expenses AS DECIMAL(18,2)) AS net,
       CASE WHEN income - expenses >= 0 THEN 'surplus' ELSE 'deficit' END AS status
FROM s
