-- Bank-wide 30-day report in one row: bank totals and top categories, shop revenue and top categories.
WITH e AS (
  SELECT COALESCE(category, 'Other') AS category, CAST(amount AS DECIMAL(18,2)) AS amt FROM ledger_entries
  WHERE amount IS NOT NULL AND TRY_CAST(date AS DATE) BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
), bc AS (
  SELECT category, SUM(-amt) AS spend FROM e WHERE amt < 0 GROUP BY 1
), so AS (
  SELECT p.category, o.quantity * CAST(p.price AS DECIMAL(18,2)) AS amount
  FROM shop_orders o JOIN shop_products p ON p.product_id = o.product_id
  WHERE o.order_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
), sc AS (
  SELECT category, SUM(amount) AS revenue FROM so GROUP BY 1
)
SELECT
  (SELECT CAST(COALESCE(SUM(CASE WHEN amt < 0 THEN -amt END), 0) AS DECIMAL(18,2)) FROM e) AS bank_spend,
  (SELECT CAST(COALESCE(SUM(CASE WHEN amt > 0 THEN amt END), 0) AS DECIMAL(18,2)) FROM e) AS bank_income,
  (SELECT CAST(COUNT(*) FILTER (WHERE amt < 0) AS BIGINT) FROM e) AS expense_count,
  (SELECT COALESCE(list({'category': category, 'spend': CAST(spend AS DECIMAL(18,2))}
                        ORDER BY spend DESC, category ASC)[1:8], []) FROM bc) AS bank_top,
  (SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) FROM so) AS shop_revenue,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM so) AS shop_orders,
  (SELECT COALESCE(list({'category': category, 'revenue': CAST(revenue AS DECIMAL(18,2))}
                        ORDER BY revenue DESC, category ASC)[1:5], []) FROM sc) AS shop_top
