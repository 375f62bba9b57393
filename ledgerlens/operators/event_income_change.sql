-- Pay change per customer: later half of 90-day pay credits against the earlier half.
WITH p AS (
  SELECT a.customer_id, TRY_CAST(l.date AS DATE) AS d, CAST(l.amount AS DECIMAL(18,2)) AS amt,
         l.description, l.account_id
  FROM ledger_entries l JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL AND l.amount > 0
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-10-02' AND DATE '2024-12-31'
    AND (lower(l.description) LIKE '%salary%' OR lower(l.description) LIKE '%payroll%'
         OR lower(l.description) LIKE '%wage%' OR lower(l.description) LIKE '%income%')
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY d, amt, description, account_id) AS rn,
         COUNT(*) OVER (PARTITION BY customer_id) AS n
  FROM p
), s AS (
  SELECT customer_id, ANY_VALUE(n) AS n,
         SUM(amt) FILTER (WHERE rn <= n // 2) AS first_sum,
         SUM(amt) FILTER (WHERE rn > n - n // 2) AS last_sum
  FROM r GROUP BY 1
)
SELECT customer_id, CAST(n AS BIGINT) AS n_credits,
       CAST(first_sum AS DOUBLE) / (n // 2) AS earlier_mean,
       CAST(last_sum AS DOUBLE) / (n // 2) AS later_mean,
       CAST(last_sum - first_sum AS DOUBLE) / CAST(first_sum AS DOUBLE) * 100 AS change_pct,
       CASE WHEN last_sum > first_sum THEN 'increase' ELSE 'decrease' END AS direction,
       'Medium' AS confidence
FROM s
WHERE n >= 2 AND abs(last_sum - first_sum) * 5 > first_sum
