-- Per customer: 90-day savings rate and risk appetite from age and investment holdings.
WITH f AS (
  SELECT a.customer_id,
         SUM(CASE WHEN CAST(l.amount AS DECIMAL(18,2)) > 0 THEN CAST(l.amount AS DECIMAL(18,2)) ELSE 0 END) AS inc,
         SUM(CASE WHEN CAST(l.amount AS DECIMAL(18,2)) > 0 AND l.category = 'Savings'
                  THEN CAST(l.amount AS DECIMAL(18,2)) ELSE 0 END) AS sav
  FROM ledger_entries l JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-10-02' AND DATE '2024-12-31'
  GROUP BY 1
), h AS (
  SELECT customer_id,
         bool_or(lower(product_type) LIKE '%stocks%' OR lower(product_type) LIKE '%shares%') AS invests
  FROM accounts WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT c.customer_id,
       CASE WHEN COALESCE(inc, 0) > 0 THEN CAST(sav AS DOUBLE) / CAST(inc AS DOUBLE) ELSE 0.0 END AS savings_rate,
       CASE WHEN c.age IS NULL THEN NULL
            WHEN c.age < 35 AND COALESCE(inc, 0) > 0 AND sav * 100 >= inc * 15
              THEN CASE WHEN COALESCE(invests, false) THEN 'Adventurous' ELSE 'Moderate' END
            WHEN c.age >= 55 THEN 'Conservative'
            ELSE 'Moderate' END AS risk_appetite
FROM customers c LEFT JOIN f USING (customer_id) LEFT JOIN h USING (customer_id)
