-- Each distinct raw model name, normalised, with its price key and prices per million tokens.
WITH m AS (
  SELECT DISTINCT model FROM llm_call_logs
), n AS (
  SELECT model, COALESCE(split_part(lower(trim(model)), '/', -1), '') AS normalised FROM m
), k AS (
  SELECT * FROM (VALUES
    (1, 'gemini-3.5-flash', 1.50, 9.00), (2, 'gemini-3.1-pro-preview', 2.00, 12.00),
    (3, 'gemini-3-flash-preview', 0.50, 3.00), (4, 'gemini-3-pro-preview', 2.00, 12.00),
    (5, 'gemini-2.5-flash', 0.30, 2.50), (6, 'gemini-2.5-pro', 1.25, 10.00),
    (7, 'gemini-2.0-flash', 0.10, 0.40), (8, 'gemini-2.0-flash-thinking', 0.10, 0.40),
    (9, 'gemini-2.0-pro', 1.25, 10.00), (10, 'gemini-1.5-flash', 0.075, 0.30),
    (11, 'gemini-1.5-pro', 1.25, 5.00), (12, 'gemini-1.0-pro', 0.50, 1.50),
    (13, 'gemini-ultra', 2.00, 8.00)) AS t(pos, price_key, pin, pout)
), best AS (
  SELECT n.model, n.normalised, k.price_key, k.pin, k.pout,
         ROW_NUMBER() OVER (PARTITION BY n.model ORDER BY k.pos) AS rn
  FROM n LEFT JOIN k ON starts_with(n.normalised, k.price_key)
)
SELECT model, normalised, price_key,
       CAST(COALESCE(pin, 0.30) AS DOUBLE) AS input_price, CAST(COALESCE(pout, 2.50) AS DOUBLE) AS output_price
FROM best WHERE rn = 1
