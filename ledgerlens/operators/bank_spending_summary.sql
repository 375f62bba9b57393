-- Whole bank, last 30 days: spending, income and number of expense entries.
SELECT CAST(COALESCE(SUM(CASE WHEN amt < 0 THEN -amt END), 0) AS DECIMAL(18,2)) AS total_spend,
       CAST(COALESCE(SUM(CASE WHEN amt > 0 THEN amt END), 0) AS DECIMAL(18,2)) AS total_income,
       CAST(COUNT(*) FILTER (WHERE amt < 0) AS BIGINT) AS expense_count
FROM (SELECT CAST(amount AS DECIMAL(18,2)) AS amt FROM ledger_entries
      WHERE amount IS NOT NULL
        AND TRY_CAST(date AS DATE) BETWEEN DATE '2024-12-01' AND DATE '2024-12-31')
