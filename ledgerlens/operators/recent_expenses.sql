-- Per customer: the fifteen newest 30-day expense entries.
WITH e AS (
  SELECT a.customer_id, l.account_id, l.description, COALESCE(l.category, 'Other') AS category,
         TRY_CAST(l.date AS DATE) AS entry_date, CAST(-CAST(l.amount AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS spend
  FROM ledger_entries l JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL AND l.amount < 0
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
      ORDER BY entry_date DESC, spend DESC, description ASC NULLS LAST, category ASC NULLS LAST,
               account_id ASC NULLS LAST) AS rank
  FROM e
)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, entry_date, account_id, description, category, spend
FROM r WHERE rank <= 15
