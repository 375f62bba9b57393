-- Owned ledger entries dated within the 90 days up to 2024-12-31 (both ends included).
SELECT a.customer_id,
       l.account_id,
       TRY_CAST(l.date AS DATE) AS entry_date,
       l.description,
       CAST(l.amount AS DECIMAL(18,2)) AS amount,
       COALESCE(l.category, 'Other') AS category
FROM ledger_entries l
JOIN accounts a ON a.account_id = l.account_id
WHERE a.customer_id IS NOT NULL
  AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-12-31' - INTERVAL 90 DAY AND DATE '2024-12-31'
