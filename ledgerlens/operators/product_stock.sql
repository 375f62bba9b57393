-- Products matching each search term of a batch built from the catalogue: every word of every
-- product name, each category in upper case, and the empty term (LIKE '%term%', case-insensitive).
WITH terms AS (
  SELECT DISTINCT term FROM (
    SELECT unnest(string_split(name, ' ')) AS term FROM shop_products
    UNION ALL SELECT upper(category) FROM shop_products
    UNION ALL SELECT '')
)
SELECT t.term, p.product_id, p.name, p.category, CAST(p.price AS DECIMAL(18,2)) AS price, p.stock
FROM terms t JOIN shop_products p ON lower(p.name) LIKE '%' || lower(t.term) || '%'
