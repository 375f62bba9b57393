-- Per customer: stored age, any 90-day entry in a childcare category, and the life stage.
WITH care AS (
  SELECT a.customer_id, bool_or(COALESCE(lower(l.category) LIKE '%childcare%', false)) AS has_childcare
  FROM ledger_entries l JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-10-02' AND DATE '2024-12-31'
  GROUP BY 1
)
SELECT c.customer_id, c.age, COALESCE(has_childcare, false) AS has_childcare,
       CASE WHEN c.age IS NULL THEN NULL
            WHEN c.age <= 24 THEN 'Student / Early Career'
            WHEN c.age <= 35 THEN CASE WHEN has_childcare THEN 'Young Family' ELSE 'Young Professional' END
            WHEN c.age <= 50 THEN CASE WHEN has_childcare THEN 'Young Family' ELSE 'Established Professional' END
            WHEN c.age <= 65 THEN 'Pre-Retirement'
            ELSE 'Retired' END AS life_stage
FROM customers c LEFT JOIN care USING (customer_id)
