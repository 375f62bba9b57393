-- One profile row per customer: demographics, position, cash flow, life stage, risk, gaps, premier flag.
WITH f AS (
  SELECT a.customer_id,
         SUM(CASE WHEN amt > 0 THEN amt ELSE 0 END) AS inc,
         SUM(CASE WHEN amt < 0 THEN -amt ELSE 0 END) AS exp,
         SUM(CASE WHEN amt > 0 AND l.category = 'Savings' THEN amt ELSE 0 END) AS sav,
         bool_or(COALESCE(lower(l.category) LIKE '%childcare%', false)) AS care
  FROM (SELECT *, CAST(amount AS DECIMAL(18,2)) AS amt FROM ledger_entries) l
  JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-10-02' AND DATE '2024-12-31'
  GROUP BY 1
), pos AS (
  SELECT customer_id,
         SUM(CASE WHEN bal > 0 THEN bal ELSE 0 END) AS assets,
         SUM(CASE WHEN bal < 0 THEN -bal ELSE 0 END) AS debt,
         SUM(CASE WHEN bal > 0 AND (t LIKE '%savings%' OR t LIKE '%current%' OR t LIKE '%isa%') THEN bal ELSE 0 END) AS acc,
         COALESCE(bool_or(t LIKE '%savings%' OR t LIKE '%isa%' OR t LIKE '%bond%'), false) AS h_sav,
         COALESCE(bool_or(t LIKE '%isa%'), false) AS h_isa,
         COALESCE(bool_or(t LIKE '%cash isa%'), false) AS h_cash,
         COALESCE(bool_or(t LIKE '%stocks%' OR t LIKE '%shares%'), false) AS h_inv,
         COALESCE(bool_or(t LIKE '%lifetime%'), false) AS h_lisa,
         COALESCE(bool_or(t LIKE '%mortgage%'), false) AS h_mort,
         COALESCE(bool_or(t LIKE '%insurance%' OR t LIKE '%protection%'), false) AS h_prot
  FROM (SELECT customer_id, CAST(balance AS DECIMAL(18,2)) AS bal, lower(product_type) AS t FROM accounts)
  WHERE customer_id IS NOT NULL GROUP BY 1
), j AS (
  SELECT c.customer_id, c.name, c.age, c.income_band,
         COALESCE(assets, 0) AS assets, COALESCE(debt, 0) AS debt, COALESCE(acc, 0) AS acc,
         COALESCE(inc, 0) AS inc, COALESCE(exp, 0) AS exp, COALESCE(sav, 0) AS sav, COALESCE(care, false) AS care,
         COALESCE(h_sav, false) AS h_sav, COALESCE(h_isa, false) AS h_isa, COALESCE(h_cash, false) AS h_cash,
         COALESCE(h_inv, false) AS h_inv, COALESCE(h_lisa, false) AS h_lisa, COALESCE(h_mort, false) AS h_mort,
         COALESCE(h_prot, false) AS h_prot
  FROM customers c LEFT JOIN f USING (customer_id) LEFT JOIN pos USING (customer_id)
)
SELECT customer_id, name, age, income_band,
       CAST(assets AS DECIMAL(18,2)) AS total_assets, CAST(debt AS DECIMAL(18,2)) AS total_debt,
       CAST(acc AS DECIMAL(18,2)) AS accessible_savings,
       CAST(inc AS DOUBLE) / 3 AS monthly_income, CAST(exp AS DOUBLE) / 3 AS monthly_expenses,
       CASE WHEN inc > 0 THEN CAST(sav AS DOUBLE) / CAST(inc AS DOUBLE) ELSE 0.0 END AS savings_rate,
       CASE WHEN age IS NULL THEN NULL
            WHEN age <= 24 THEN 'Student / Early Career'
            WHEN age <= 35 THEN CASE WHEN care THEN 'Young Family' ELSE 'Young Professional' END
            WHEN age <= 50 THEN CASE WHEN care THEN 'Young Family' ELSE 'Established Professional' END
            WHEN age <= 65 THEN 'Pre-Retirement'
            ELSE 'Retired' END AS life_stage,
       CASE WHEN age IS NULL THEN NULL
            WHEN age < 35 AND inc > 0 AND sav * 100 >= inc * 15
              THEN CASE WHEN h_inv THEN 'Adventurous' ELSE 'Moderate' END
            WHEN age >= 55 THEN 'Conservative'
            ELSE 'Moderate' END AS risk_appetite,
       list_filter([CASE WHEN NOT h_sav THEN 'no_savings' END,
                    CASE WHEN NOT h_isa THEN 'no_isa' END,
                    CASE WHEN h_isa AND NOT h_cash THEN 'no_cash_isa' END,
                    CASE WHEN NOT h_inv AND age < 50 THEN 'no_investments' END,
                    CASE WHEN NOT h_lisa AND age BETWEEN 18 AND 39 THEN 'no_lifetime_isa' END,
                    CASE WHEN h_mort AND NOT h_prot THEN 'no_protection' END], lambda g: g IS NOT NULL) AS gaps,
       (inc * 4 >= 75000 OR assets >= 100000 OR COALESCE(income_band = '75k_plus', false)) AS premier_eligible
FROM j
