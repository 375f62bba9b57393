-- House purchase (or else new mortgage) per customer over 90 days, with the earliest mortgage debit.
WITH e AS (
  SELECT a.customer_id, TRY_CAST(l.date AS DATE) AS d, CAST(l.amount AS DECIMAL(18,2)) AS amt,
         COALESCE(lower(l.description), '') AS t
  FROM ledger_entries l JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-10-02' AND DATE '2024-12-31'
), h AS (
  SELECT customer_id, COUNT(*) AS n FROM e
  WHERE t LIKE '%stamp duty%' OR t LIKE '%sdlt%' OR t LIKE '%conveyancing%' OR t LIKE '%solicitor%'
     OR t LIKE '%land registry%'
  GROUP BY 1
), m AS (
  SELECT customer_id, d, amt,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY d, amt) AS rn
  FROM e WHERE t LIKE '%mortgage%' AND amt < 0
), firsts AS (SELECT customer_id, d, amt FROM m WHERE rn = 1)
SELECT COALESCE(h.customer_id, firsts.customer_id) AS customer_id,
       CASE WHEN h.n > 0 THEN 'house_purchase' ELSE 'new_mortgage' END AS event,
       CASE WHEN h.n > 0 THEN 'High' ELSE 'Medium' END AS confidence,
       CAST(COALESCE(h.n, 0) AS BIGINT) AS evidence_count,
       firsts.d AS first_mortgage_date,
       CAST(firsts.amt AS DECIMAL(18,2)) AS first_mortgage_amount
FROM h FULL OUTER JOIN firsts ON h.customer_id = firsts.customer_id
