-- Per shop user with 30-day orders: total, order count and top eight categories.
WITH o AS (
  SELECT o.user_id, p.category, CAST(o.quantity * CAST(p.price AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS amount
  FROM shop_orders o JOIN shop_products p ON p.product_id = o.product_id
  WHERE o.order_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
), c AS (
  SELECT user_id, category, SUM(amount) AS amount, COUNT(*) AS n FROM o GROUP BY 1, 2
)
SELECT user_id, CAST(SUM(amount) AS DECIMAL(18,2)) AS total, CAST(SUM(n) AS BIGINT) AS order_count,
       list({'category': category, 'amount': CAST(amount AS DECIMAL(18,2))}
            ORDER BY amount DESC, category ASC)[1:8] AS top_categories
FROM c GROUP BY user_id
