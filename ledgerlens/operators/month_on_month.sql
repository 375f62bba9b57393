-- Per customer and category: spend in the last 30 days against the prior 30 (day -30 in both).
WITH e AS (
  SELECT a.customer_id, COALESCE(l.category, 'Other') AS category, -CAST(l.amount AS DECIMAL(18,2)) AS spend,
         TRY_CAST(l.date AS DATE) AS d
  FROM ledger_entries l JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL AND l.amount < 0
), s AS (
  SELECT customer_id, category,
         SUM(CASE WHEN d BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' THEN spend ELSE 0 END) AS cur,
         SUM(CASE WHEN d BETWEEN DATE '2024-11-01' AND DATE '2024-12-01' THEN spend ELSE 0 END) AS pri
  FROM e WHERE d BETWEEN DATE '2024-11-01' AND DATE '2024-12-31'
  GROUP BY 1, 2
), f AS (
  SELECT *, SUM(cur) OVER (PARTITION BY customer_id) AS cur_total FROM s
)
SELECT customer_id, category,
       CAST(cur AS DECIMAL(18,2)) AS current_spend,
       CAST(pri AS DECIMAL(18,2)) AS prior_spend,
       CASE WHEN pri > 0 THEN CAST(cur - pri AS DOUBLE) / CAST(pri AS DOUBLE) * 100 END AS change_pct,
       CASE WHEN pri = 0 THEN 'new'
            WHEN (cur - pri) * 100 > 5 * pri THEN 'up'
            WHEN (cur - pri) * 100 < -5 * pri THEN 'down'
            ELSE 'flat' END AS trend
FROM f WHERE cur_total > 0
