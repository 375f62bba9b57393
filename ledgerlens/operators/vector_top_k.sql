-- For every search question's embedding, the five most cosine-similar page embeddings (exact).
WITH q AS (
  SELECT DISTINCT ON (session_id, seq) session_id, seq, query_vec FROM session_events
  WHERE kind = 'search' AND query_vec IS NOT NULL
), s AS (
  SELECT q.session_id, q.seq, p.page_id,
         list_dot_product(CAST(q.query_vec AS DOUBLE[]), CAST(p.embedding AS DOUBLE[]))
         / (sqrt(list_dot_product(CAST(q.query_vec AS DOUBLE[]), CAST(q.query_vec AS DOUBLE[])))
            * sqrt(list_dot_product(CAST(p.embedding AS DOUBLE[]), CAST(p.embedding AS DOUBLE[])))) AS similarity
  FROM q CROSS JOIN site_pages p
  WHERE list_dot_product(CAST(q.query_vec AS DOUBLE[]), CAST(q.query_vec AS DOUBLE[])) > 0
    AND list_dot_product(CAST(p.embedding AS DOUBLE[]), CAST(p.embedding AS DOUBLE[])) > 0
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY session_id, seq ORDER BY similarity DESC, page_id ASC) AS rank FROM s
)
SELECT session_id, seq, CAST(rank AS INTEGER) AS rank, page_id, similarity FROM r WHERE rank <= 5
