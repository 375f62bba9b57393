-- Shop revenue, units and orders per order status, plus an ALL row.
WITH o AS (
  SELECT o.status, o.quantity, o.quantity * CAST(p.price AS DECIMAL(18,2)) AS amount
  FROM shop_orders o JOIN shop_products p ON p.product_id = o.product_id
)
SELECT status, CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(COUNT(*) AS BIGINT) AS order_count FROM o GROUP BY status
UNION ALL
SELECT 'ALL', CAST(SUM(amount) AS DECIMAL(18,2)), CAST(SUM(quantity) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM o
