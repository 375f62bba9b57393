-- The ten best-selling products by units over all orders, with revenue at current price.
WITH s AS (
  SELECT p.product_id, p.name, p.category, SUM(o.quantity) AS units,
         SUM(o.quantity * CAST(p.price AS DECIMAL(18,2))) AS revenue, COUNT(*) AS order_count
  FROM shop_orders o JOIN shop_products p ON p.product_id = o.product_id
  GROUP BY 1, 2, 3
), r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY units DESC, revenue DESC, product_id ASC) AS rank FROM s)
SELECT CAST(rank AS INTEGER) AS rank, product_id, name, category, CAST(units AS BIGINT) AS units,
       CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(order_count AS BIGINT) AS order_count
FROM r WHERE rank <= 10
