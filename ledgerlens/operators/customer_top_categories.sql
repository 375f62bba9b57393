-- Per customer: the eight categories with most 30-day spending, with share of that customer's largest.
WITH s AS (
  SELECT a.customer_id, COALESCE(l.category, 'Other') AS category,
         SUM(-CAST(l.amount AS DECIMAL(18,2))) AS spend
  FROM ledger_entries l JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL AND l.amount < 0
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
  GROUP BY 1, 2
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY spend DESC, category ASC) AS rank,
         MAX(spend) OVER (PARTITION BY customer_id) AS top
  FROM s
)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, category, CAST(spend AS DECIMAL(18,2)) AS spend,
       CAST(spend AS DOUBLE) / CAST(top AS DOUBLE) AS share_of_max
FROM r WHERE rank <= 8
