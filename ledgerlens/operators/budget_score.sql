-- Per customer: budget lines over budget, their categories, total variance and the points.
WITH lines AS (
  SELECT DISTINCT customer_id, category, CAST(monthly_budget_gbp AS DECIMAL(18,2)) AS budget
  FROM budgets
  WHERE customer_id IS NOT NULL AND category IS NOT NULL AND monthly_budget_gbp IS NOT NULL
), act AS (
  SELECT a.customer_id, l.category, SUM(-CAST(l.amount AS DECIMAL(18,2))) AS actual
  FROM ledger_entries l JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL AND l.amount < 0 AND l.category IS NOT NULL AND l.category <> 'Savings'
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
  GROUP BY 1, 2
), v AS (
  SELECT lines.customer_id, lines.category, COALESCE(actual, 0) - budget AS variance
  FROM lines LEFT JOIN act ON act.customer_id = lines.customer_id AND act.category = lines.category
), s AS (
  SELECT customer_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE variance > 0) AS over_count,
         list_sort(list_distinct(list(category) FILTER (WHERE variance > 0))) AS cats,
         SUM(variance) AS total
  FROM v GROUP BY 1
)
SELECT c.customer_id, COALESCE(n, 0) > 0 AS has_budget,
       CAST(COALESCE(over_count, 0) AS INTEGER) AS over_count,
       COALESCE(cats, []::VARCHAR[]) AS over_categories,
       CAST(COALESCE(total, 0) AS DECIMAL(18,2)) AS total_variance,
       CAST(CASE WHEN COALESCE(n, 0) = 0 THEN 12 WHEN over_count = 0 THEN 25 WHEN over_count = 1 THEN 18
                 WHEN over_count = 2 THEN 12 ELSE 5 END AS INTEGER) AS points
FROM customers c LEFT JOIN s USING (customer_id)
