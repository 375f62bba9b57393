-- Every ledger entry with its owner and date, and why the customer reports can't use it.
SELECT l.account_id, a.customer_id, l.date, TRY_STRPTIME(l.date, '%Y-%m-%d')::DATE AS entry_date, l.description,
       CAST(l.amount AS DECIMAL(18,2)) AS amount, l.type, l.category,
       CASE WHEN l.date IS NULL THEN 'no_date'
            WHEN TRY_STRPTIME(l.date, '%Y-%m-%d') IS NULL THEN 'bad_date'
            WHEN a.account_id IS NULL THEN 'unknown_account'
            WHEN a.customer_id IS NULL THEN 'no_customer' END AS refusal
FROM ledger_entries l LEFT JOIN accounts a ON a.account_id = l.account_id
