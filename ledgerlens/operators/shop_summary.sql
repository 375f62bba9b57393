-- Shop revenue at current prices and order count over the last 30 days.
SELECT CAST(COALESCE(SUM(o.quantity * CAST(p.price AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS order_count
FROM shop_orders o JOIN shop_products p ON p.product_id = o.product_id
WHERE o.order_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
