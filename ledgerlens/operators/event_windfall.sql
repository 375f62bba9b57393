-- Windfall credits per customer over 90 days.
WITH e AS (
  SELECT a.customer_id, CAST(l.amount AS DECIMAL(18,2)) AS amt, COALESCE(lower(l.description), '') AS t
  FROM ledger_entries l JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL AND l.amount > 0
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-10-02' AND DATE '2024-12-31'
)
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS credit_count, CAST(SUM(amt) AS DECIMAL(18,2)) AS total,
       'High' AS confidence
FROM e
WHERE t LIKE '%probate%' OR t LIKE '%estate%' OR t LIKE '%inheritance%' OR t LIKE '%bequest%'
   OR t LIKE '%legal settlement%' OR t LIKE '%insurance payout%' OR t LIKE '%redundancy%'
   OR t LIKE '%compensation%'
GROUP BY customer_id
