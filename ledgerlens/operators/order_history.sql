-- Every shop order with its user's email, product, quantity, current price and status.
SELECT o.order_id, o.user_id, u.email,
       CAST(ROW_NUMBER() OVER (PARTITION BY o.user_id ORDER BY o.order_date DESC, o.order_id DESC) AS INTEGER) AS order_rank,
       o.order_date, p.name AS product_name, o.quantity, CAST(p.price AS DECIMAL(18,2)) AS price,
       CAST(o.quantity * CAST(p.price AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS line_total, o.status
FROM shop_orders o
JOIN shop_users u ON u.user_id = o.user_id
JOIN shop_products p ON p.product_id = o.product_id
