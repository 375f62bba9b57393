-- Whole bank: the eight categories with most 30-day spending, with share of the largest.
WITH s AS (
  SELECT COALESCE(category, 'Other') AS category, SUM(-CAST(amount AS DECIMAL(18,2))) AS spend
  FROM ledger_entries
  WHERE amount < 0 AND TRY_CAST(date AS DATE) BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
  GROUP BY 1
), r AS (
  SELECT category, spend, ROW_NUMBER() OVER (ORDER BY spend DESC, category ASC) AS rank FROM s
)
SELECT CAST(rank AS INTEGER) AS rank, category, CAST(spend AS DECIMAL(18,2)) AS spend,
       CAST(spend AS DOUBLE) / MAX(CAST(spend AS DOUBLE)) OVER () AS share_of_max
FROM r WHERE rank <= 8
