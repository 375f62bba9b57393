-- Per customer: the recommender's inputs and its own life stage.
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
         COALESCE(bool_or(lower(product_type) LIKE '%current%'), false) AS cur,
         COALESCE(bool_or(lower(product_type) LIKE '%mortgage%'), false) AS mort
  FROM accounts WHERE customer_id IS NOT NULL GROUP BY 1
), j AS (
  SELECT c.customer_id, c.age, c.income_band, COALESCE(inc, 0) * 4 AS annual,
         COALESCE(assets, 0) AS assets, COALESCE(cur, false) AS cur, COALESCE(mort, false) AS mort,
         COALESCE(care, false) AS care
  FROM customers c LEFT JOIN f USING (customer_id) LEFT JOIN h USING (customer_id)
)
SELECT customer_id, age, income_band,
       CAST(CASE WHEN income_band = '75k_plus' THEN greatest(annual, 76000)
                 WHEN income_band = '40k_75k' THEN greatest(annual, 40000)
                 ELSE annual END AS DECIMAL(18,2)) AS annual_income,
       CAST(assets AS DECIMAL(18,2)) AS total_assets,
       cur AS has_current, mort AS has_mortgage, care AS has_childcare,
       (COALESCE(income_band = '75k_plus', false) OR assets >= 100000) AS premier_qualified,
       CASE WHEN age IS NULL THEN NULL
            WHEN NOT cur THEN CASE WHEN age <= 24 THEN 'Student / Early Career' ELSE 'Young Professional' END
            WHEN age <= 24 THEN 'Student / Early Career'
            WHEN age <= 35 THEN CASE WHEN care THEN 'Young Family' ELSE 'Young Professional' END
            WHEN age <= 50 THEN CASE WHEN care THEN 'Young Family' ELSE 'Established Professional' END
            WHEN age <= 65 THEN 'Pre-Retirement'
            ELSE 'Retired' END AS rec_life_stage
FROM j
