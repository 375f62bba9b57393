-- Per customer: 90-day savings credits as a percentage of all credits, and the points.
WITH f AS (
  SELECT a.customer_id,
         SUM(CAST(l.amount AS DECIMAL(18,2))) AS inc,
         SUM(CASE WHEN l.category = 'Savings' THEN CAST(l.amount AS DECIMAL(18,2)) ELSE 0 END) AS sav
  FROM ledger_entries l JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL AND l.amount > 0
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-10-02' AND DATE '2024-12-31'
  GROUP BY 1
), j AS (
  SELECT c.customer_id, COALESCE(inc, 0) AS inc, COALESCE(sav, 0) AS sav
  FROM customers c LEFT JOIN f USING (customer_id)
)
SELECT customer_id,
       CASE WHEN inc > 0 THEN CAST(sav AS DOUBLE) / CAST(inc AS DOUBLE) * 100 END AS savings_pct,
       CAST(CASE WHEN inc = 0 THEN 12 WHEN sav * 100 >= inc * 20 THEN 25 WHEN sav * 100 >= inc * 10 THEN 18
                 WHEN sav * 100 >= inc * 5 THEN 10 ELSE 3 END AS INTEGER) AS points
FROM j
