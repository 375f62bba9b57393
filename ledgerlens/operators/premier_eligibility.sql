-- Per customer: annualised 90-day credits, assets and the premier flag.
WITH inc AS (
  SELECT a.customer_id, SUM(CAST(l.amount AS DECIMAL(18,2))) AS credits
  FROM ledger_entries l JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL AND l.amount > 0
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-10-02' AND DATE '2024-12-31'
  GROUP BY 1
), ast AS (
  SELECT customer_id, SUM(CAST(balance AS DECIMAL(18,2))) AS assets
  FROM accounts WHERE customer_id IS NOT NULL AND balance > 0 GROUP BY 1
)
SELECT c.customer_id,
       CAST(COALESCE(credits, 0) * 4 AS DECIMAL(18,2)) AS annual_income,
       CAST(COALESCE(assets, 0) AS DECIMAL(18,2)) AS total_assets,
       (COALESCE(credits, 0) * 4 >= 75000 OR COALESCE(assets, 0) >= 100000
        OR COALESCE(c.income_band = '75k_plus', false)) AS premier_eligible
FROM customers c LEFT JOIN inc USING (customer_id) LEFT JOIN ast USING (customer_id)
