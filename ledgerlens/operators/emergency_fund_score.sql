-- Per customer: months of 90-day expenses covered by accessible savings, and the points.
WITH exp AS (
  SELECT a.customer_id, SUM(-CAST(l.amount AS DECIMAL(18,2))) AS e90
  FROM ledger_entries l JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IS NOT NULL AND l.amount < 0
    AND TRY_CAST(l.date AS DATE) BETWEEN DATE '2024-10-02' AND DATE '2024-12-31'
  GROUP BY 1
), acc AS (
  SELECT customer_id, SUM(CAST(balance AS DECIMAL(18,2))) AS accessible
  FROM accounts
  WHERE customer_id IS NOT NULL AND balance > 0
    AND (lower(product_type) LIKE '%savings%' OR lower(product_type) LIKE '%current%' OR lower(product_type) LIKE '%isa%')
  GROUP BY 1
), j AS (
  SELECT c.customer_id, COALESCE(e90, 0) AS e90, COALESCE(accessible, 0) AS acc
  FROM customers c LEFT JOIN exp USING (customer_id) LEFT JOIN acc USING (customer_id)
)
SELECT customer_id,
       CASE WHEN e90 > 0 THEN CAST(acc AS DOUBLE) * 3 / CAST(e90 AS DOUBLE) END AS months_covered,
       CAST(CASE WHEN e90 = 0 THEN 12 WHEN acc * 3 >= 6 * e90 THEN 25 WHEN acc * 3 >= 3 * e90 THEN 20
                 WHEN acc * 3 >= e90 THEN 10 ELSE 3 END AS INTEGER) AS points
FROM j
