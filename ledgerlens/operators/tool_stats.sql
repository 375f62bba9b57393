-- Means and medians are exact decimals rounded half up to 2 places.
-- Per tool: calls, successes, errors, mean / median / p95 duration and share of the busiest tool.
WITH calls AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY call_id) AS dup FROM tool_call_logs) WHERE dup = 1
), d AS (
  SELECT tool_name, duration_ms,
         ROW_NUMBER() OVER (PARTITION BY tool_name ORDER BY duration_ms) - 1 AS idx,
         COUNT(*) OVER (PARTITION BY tool_name) AS n
  FROM calls WHERE duration_ms IS NOT NULL
), p AS (
  SELECT tool_name, quantile_cont(CAST(duration_ms AS DECIMAL(38,6)), 0.5) AS p50,
         MAX(CASE WHEN idx = (n * 95) // 100 THEN duration_ms END) AS p95
  FROM d GROUP BY 1
), b AS (
  SELECT tool_name, COUNT(*) AS calls, COUNT(*) FILTER (WHERE success) AS successes,
         COUNT(*) FILTER (WHERE NOT success) AS errors, AVG(duration_ms) AS mean_ms
  FROM calls GROUP BY 1
)
SELECT b.tool_name, CAST(calls AS BIGINT) AS calls, CAST(successes AS BIGINT) AS successes,
       CAST(errors AS BIGINT) AS errors,
       CAST(COALESCE(round(CAST(mean_ms AS DECIMAL(38,6)), 2), 0) AS DOUBLE) AS mean_ms,
       CAST(COALESCE(round(p50, 2), 0) AS DOUBLE) AS p50_ms,
       round(COALESCE(p95, 0), 2) AS p95_ms,
       CAST(calls AS DOUBLE) / MAX(calls) OVER () AS share_of_busiest,
       CAST(SUM(calls) OVER () AS BIGINT) AS total_calls
FROM b LEFT JOIN p USING (tool_name)
