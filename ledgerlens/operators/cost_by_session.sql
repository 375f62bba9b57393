-- Per chat session: model-call cost, tokens, call count and mean latency.
-- Latency is the exact millisecond count rounded half up to 2 places.
WITH calls AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY call_id) AS dup FROM llm_call_logs) WHERE dup = 1
), k AS (
  SELECT * FROM (VALUES
    (1, 'gemini-3.5-flash', 1.50, 9.00), (2, 'gemini-3.1-pro-preview', 2.00, 12.00),
    (3, 'gemini-3-flash-preview', 0.50, 3.00), (4, 'gemini-3-pro-preview', 2.00, 12.00),
    (5, 'gemini-2.5-flash', 0.30, 2.50), (6, 'gemini-2.5-pro', 1.25, 10.00),
    (7, 'gemini-2.0-flash', 0.10, 0.40), (8, 'gemini-2.0-flash-thinking', 0.10, 0.40),
    (9, 'gemini-2.0-pro', 1.25, 10.00), (10, 'gemini-1.5-flash', 0.075, 0.30),
    (11, 'gemini-1.5-pro', 1.25, 5.00), (12, 'gemini-1.0-pro', 0.50, 1.50),
    (13, 'gemini-ultra', 2.00, 8.00)) AS t(pos, price_key, pin, pout)
), priced AS (
  SELECT c.call_id, ANY_VALUE(c.model) AS model,
         CAST(COALESCE(arg_min(k.pin, k.pos), 0.30) AS DOUBLE) AS pin,
         CAST(COALESCE(arg_min(k.pout, k.pos), 2.50) AS DOUBLE) AS pout
  FROM calls c LEFT JOIN k ON starts_with(COALESCE(split_part(lower(trim(c.model)), '/', -1), ''), k.price_key)
  GROUP BY c.call_id
), records AS (
  SELECT c.call_id, c.end_ts AS ts, COALESCE(c.session_id, 'unknown') AS session_id, c.agent_name, c.model,
         COALESCE(c.input_tokens, 0) AS input_tokens, COALESCE(c.output_tokens, 0) AS output_tokens,
         COALESCE(c.input_tokens, 0) + COALESCE(c.output_tokens, 0) AS total_tokens,
         round((COALESCE(c.input_tokens, 0) * p.pin + COALESCE(c.output_tokens, 0) * p.pout) / 1000000.0, 8) AS cost_usd,
         CASE WHEN c.start_ts IS NULL THEN 0.0
              ELSE CAST(round(CAST((epoch_us(c.end_ts) - epoch_us(c.start_ts)) / 1000.0 AS DECIMAL(38,3)), 2) AS DOUBLE) END AS latency_ms,
         COALESCE(substring(array_to_string(list_filter(c.prompt_parts, lambda x: x IS NOT NULL), ' '), 1, 500), '') AS prompt_preview,
         COALESCE(substring(array_to_string(list_filter(c.response_parts, lambda x: x IS NOT NULL), ' '), 1, 500), '') AS response_preview
  FROM calls c JOIN priced p ON p.call_id = c.call_id
)
SELECT session_id, CAST(COUNT(*) AS BIGINT) AS calls, CAST(SUM(input_tokens) AS BIGINT) AS input_tokens,
       CAST(SUM(output_tokens) AS BIGINT) AS output_tokens, CAST(SUM(total_tokens) AS BIGINT) AS total_tokens,
       round(SUM(cost_usd), 8) AS cost_usd, CAST(round(CAST(AVG(latency_ms) AS DECIMAL(38,6)), 2) AS DOUBLE) AS mean_latency_ms
FROM records GROUP BY session_id
