-- New dependant per customer from 90 days of childcare descriptions.
WITH e AS (
  SELECT a.customer_id, CAST(l.amount AS DECIMAL(18,2)) AS amt, COALESCE(lower(l.description), '') AS t
  FROM ledger_entries l JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-10-02' AND DATE '2024-12-31'
), c AS (
  SELECT * FROM e
  WHERE t LIKE '%childcare%' OR t LIKE '%nursery%' OR t LIKE '%creche%' OR t LIKE '%childminder%'
     OR t LIKE '%baby essentials%' OR t LIKE '%mothercare%' OR t LIKE '%mamas & papas%'
     OR t LIKE '%nappies%' OR t LIKE '%baby gear%'
)
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS entry_count,
       CAST(COUNT(*) FILTER (WHERE amt < 0) AS BIGINT) AS debit_count,
       CASE WHEN COUNT(*) FILTER (WHERE amt < 0) >= 2 THEN 'High' ELSE 'Medium' END AS confidence,
       CAST(COALESCE(SUM(-amt) FILTER (WHERE amt < 0), 0) AS DOUBLE) / 3 AS monthly_cost
FROM c GROUP BY customer_id
