-- Per customer: net balance, all-time debits and the accounts held.
WITH acc AS (
  SELECT customer_id, SUM(CAST(balance AS DECIMAL(18,2))) AS net,
         list({'account_id': account_id, 'product_type': product_type,
               'balance': CAST(balance AS DECIMAL(18,2))} ORDER BY account_id) AS accounts
  FROM accounts WHERE customer_id IS NOT NULL GROUP BY 1
), deb AS (
  SELECT a.customer_id, SUM(-CAST(l.amount AS DECIMAL(18,2))) AS debits
  FROM ledger_entries l JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL AND l.amount < 0 GROUP BY 1
)
SELECT c.customer_id, CAST(COALESCE(net, 0) AS DECIMAL(18,2)) AS net_balance,
       CAST(COALESCE(debits, 0) AS DECIMAL(18,2)) AS total_debits,
       COALESCE(accounts, []) AS accounts
FROM customers c LEFT JOIN acc USING (customer_id) LEFT JOIN deb USING (customer_id)
