-- The shared per-customer aggregate: demographics, account position and 90-day cash flow.
WITH acc AS (
  SELECT customer_id, COUNT(*) AS n_accounts,
         SUM(CASE WHEN bal > 0 THEN bal END) AS assets,
         SUM(CASE WHEN bal < 0 THEN -bal END) AS debt,
         SUM(CASE WHEN bal > 0 AND (t LIKE '%savings%' OR t LIKE '%current%' OR t LIKE '%isa%') THEN bal END) AS accessible,
         list_sort(list_distinct(list(trim(t)) FILTER (WHERE t IS NOT NULL))) AS holdings
  FROM (SELECT customer_id, CAST(balance AS DECIMAL(18,2)) AS bal, lower(product_type) AS t FROM accounts)
  WHERE customer_id IS NOT NULL GROUP BY 1
), f AS (
  SELECT a.customer_id,
         SUM(CASE WHEN amt > 0 THEN amt END) AS inc,
         SUM(CASE WHEN amt < 0 THEN -amt END) AS exp,
         SUM(CASE WHEN amt > 0 AND l.category = 'Savings' THEN amt END) AS sav,
         SUM(CASE WHEN amt < 0 AND l.category = 'Housing' AND lower(l.description) LIKE '%mortgage%' THEN -amt END) AS pay,
         bool_or(COALESCE(lower(l.category) LIKE '%childcare%', false)) AS care_any
  FROM (SELECT *, CAST(amount AS DECIMAL(18,2)) AS amt FROM ledger_entries) l
  JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-10-02' AND DATE '2024-12-31'
  GROUP BY 1
)
SELECT c.customer_id, c.name, c.age, c.income_band,
       CAST(COALESCE(n_accounts, 0) AS BIGINT) AS n_accounts,
       CAST(COALESCE(assets, 0) AS DECIMAL(18,2)) AS total_assets,
       CAST(COALESCE(debt, 0) AS DECIMAL(18,2)) AS total_debt,
       CAST(COALESCE(accessible, 0) AS DECIMAL(18,2)) AS accessible_savings,
       COALESCE(holdings, []::VARCHAR[]) AS holdings,
       COALESCE(len(list_filter(holdings, lambda h: h LIKE '%mortgage%')) > 0, false) AS has_mortgage,
       COALESCE(len(list_filter(holdings, lambda h: h LIKE '%current%')) > 0, false) AS has_current,
       CAST(COALESCE(inc, 0) AS DECIMAL(18,2)) AS income_90d,
       CAST(COALESCE(exp, 0) AS DECIMAL(18,2)) AS expenses_90d,
       CAST(COALESCE(sav, 0) AS DECIMAL(18,2)) AS savings_90d,
       CAST(COALESCE(pay, 0) AS DECIMAL(18,2)) AS debt_payments_90d,
       COALESCE(care_any, false) AS has_childcare
FROM customers c LEFT JOIN acc USING (customer_id) LEFT JOIN f USING (customer_id)
