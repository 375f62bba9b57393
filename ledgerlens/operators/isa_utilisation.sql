-- Per customer: ISA balance, the ISA product types held, and whether there is any ISA.
WITH i AS (
  SELECT customer_id, SUM(CAST(balance AS DECIMAL(18,2))) AS bal,
         array_to_string(list_sort(list_distinct(list(product_type))), ', ') AS types, COUNT(*) AS n
  FROM accounts WHERE customer_id IS NOT NULL AND lower(product_type) LIKE '%isa%'
  GROUP BY 1
)
SELECT c.customer_id, CAST(COALESCE(bal, 0) AS DECIMAL(18,2)) AS isa_balance,
       COALESCE(types, '') AS isa_types, COALESCE(n, 0) > 0 AS has_isa
FROM customers c LEFT JOIN i USING (customer_id)
