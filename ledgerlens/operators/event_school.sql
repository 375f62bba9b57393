-- Education costs per customer from 90 days of school-related descriptions.
WITH e AS (
  SELECT a.customer_id, CAST(l.amount AS DECIMAL(18,2)) AS amt, COALESCE(lower(l.description), '') AS t
  FROM ledger_entries l JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-10-02' AND DATE '2024-12-31'
)
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS entry_count,
       CAST(COALESCE(SUM(-amt) FILTER (WHERE amt < 0), 0) AS DECIMAL(18,2)) AS total,
       'Medium' AS confidence
FROM e
WHERE t LIKE '%school fees%' OR t LIKE '%private school%' OR t LIKE '%prep school%' OR t LIKE '%uniform%'
   OR t LIKE '%school dinners%'
GROUP BY customer_id
