-- The five product categories with most 30-day shop revenue.
WITH s AS (
  SELECT p.category, SUM(o.quantity * CAST(p.price AS DECIMAL(18,2))) AS revenue
  FROM shop_orders o JOIN shop_products p ON p.product_id = o.product_id
  WHERE o.order_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
  GROUP BY 1
), r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY revenue DESC, category ASC) AS rank FROM s)
SELECT CAST(rank AS INTEGER) AS rank, category, CAST(revenue AS DECIMAL(18,2)) AS revenue FROM r WHERE rank <= 5
