-- Per customer: account count, assets, debt, accessible savings, holdings and flags.
WITH acc AS (
  SELECT customer_id, product_type, CAST(balance AS DECIMAL(18,2)) AS bal
  FROM accounts WHERE customer_id IS NOT NULL
), agg AS (
  SELECT customer_id,
         COUNT(*) AS n_accounts,
         SUM(CASE WHEN bal > 0 THEN bal END) AS total_assets,
         SUM(CASE WHEN bal < 0 THEN -bal END) AS total_debt,
         SUM(CASE WHEN bal > 0 AND (lower(product_type) LIKE '%savings%' OR lower(product_type) LIKE '%current%'
                                    OR lower(product_type) LIKE '%isa%') THEN bal END) AS accessible_savings,
         list_sort(list_distinct(list(trim(lower(product_type))) FILTER (WHERE product_type IS NOT NULL))) AS holdings
  FROM acc GROUP BY customer_id
)
SELECT c.customer_id,
       CAST(COALESCE(n_accounts, 0) AS BIGINT) AS n_accounts,
       CAST(COALESCE(total_assets, 0) AS DECIMAL(18,2)) AS total_assets,
       CAST(COALESCE(total_debt, 0) AS DECIMAL(18,2)) AS total_debt,
       CAST(COALESCE(accessible_savings, 0) AS DECIMAL(18,2)) AS accessible_savings,
       COALESCE(holdings, []::VARCHAR[]) AS holdings,
       COALESCE(len(list_filter(holdings, lambda h: h LIKE '%mortgage%')) > 0, false) AS has_mortgage,
       COALESCE(len(list_filter(holdings, lambda h: h LIKE '%current%')) > 0, false) AS has_current
FROM customers c LEFT JOIN agg USING (customer_id)
