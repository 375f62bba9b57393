-- Large one-off credits (above four times the monthly baseline) for customers without a windfall.
WITH e AS (
  SELECT a.customer_id, CAST(l.amount AS DECIMAL(18,2)) AS amt, COALESCE(lower(l.description), '') AS t
  FROM ledger_entries l JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL AND l.amount > 0
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-10-02' AND DATE '2024-12-31'
), windfall AS (
  SELECT DISTINCT customer_id FROM e
  WHERE t LIKE '%probate%' OR t LIKE '%estate%' OR t LIKE '%inheritance%' OR t LIKE '%bequest%'
     OR t LIKE '%legal settlement%' OR t LIKE '%insurance payout%' OR t LIKE '%redundancy%'
     OR t LIKE '%compensation%'
), base AS (
  SELECT customer_id, SUM(amt) AS b FROM e
  WHERE NOT (t LIKE '%interest%' OR t LIKE '%dividend%' OR t LIKE '%bonus%' OR t LIKE '%transfer%')
  GROUP BY 1
)
SELECT e.customer_id, CAST(COUNT(*) AS BIGINT) AS credit_count, CAST(MAX(amt) AS DECIMAL(18,2)) AS largest,
       CAST(ANY_VALUE(base.b) AS DOUBLE) / 3 AS baseline, 'Medium' AS confidence
FROM e JOIN base ON base.customer_id = e.customer_id
WHERE e.customer_id NOT IN (SELECT customer_id FROM windfall)
  AND base.b > 0 AND e.amt * 3 > base.b * 4
  AND NOT (t LIKE '%salary%' OR t LIKE '%payroll%' OR t LIKE '%pension%' OR t LIKE '%wage%' OR t LIKE '%freelance%')
GROUP BY e.customer_id
