-- Per customer: accounts joined with all their ledger entries, newest 200 rows.
WITH r AS (
  SELECT c.customer_id, a.account_id, a.product_type, CAST(a.balance AS DECIMAL(18,2)) AS balance,
         TRY_CAST(l.date AS DATE) AS entry_date, l.description, CAST(l.amount AS DECIMAL(18,2)) AS amount, l.category
  FROM customers c
  JOIN accounts a ON a.customer_id = c.customer_id
  LEFT JOIN ledger_entries l ON l.account_id = a.account_id
), n AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
    ORDER BY entry_date DESC NULLS LAST, amount ASC NULLS LAST, description ASC NULLS LAST,
             category ASC NULLS LAST, account_id ASC NULLS LAST) AS rank
  FROM r
)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, account_id, product_type, balance, entry_date,
       description, amount, category
FROM n WHERE rank <= 200
