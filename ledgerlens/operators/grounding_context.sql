-- One source-tagged context and distinct source list per question, from its BM25 hits.
WITH p AS (
  SELECT page_id, url, html, lower(regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:@]*@)?([^/?#:]*)', 2)) AS host
  FROM site_pages WHERE html IS NOT NULL
), pq AS (
  SELECT page_id, url,
         regexp_extract_all(regexp_replace(html, '<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>|<nav\b[^>]*>.*?</nav\s*>|<footer\b[^>]*>.*?</footer\s*>', '', 'gis'),
                            '<p(?:\s[^>]*)?>(.*?)</p\s*>', 1, 'is') AS paras
  FROM p WHERE host = 'fernbank.example' OR host LIKE '%.fernbank.example'
), pc AS (
  SELECT page_id, url,
         list_filter(list_transform(paras, lambda x:
           trim(regexp_replace(replace(replace(replace(replace(replace(replace(
             regexp_replace(x, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''),
             '&apos;', ''''), '&amp;', '&'), '\s+', ' ', 'g'))), lambda y: y <> '') AS texts
  FROM pq
), passages AS (
  SELECT page_id, url, i AS passage_no, texts[i] AS text,
         regexp_extract_all(lower(texts[i]), '[\p{L}\p{N}]+') AS toks
  FROM pc, range(1, len(texts) + 1) AS r(i)
), stats AS (
  SELECT COUNT(*) AS n, AVG(len(toks)) AS avgdl FROM passages
), tf AS (
  SELECT page_id, passage_no, token, COUNT(*) AS tf, ANY_VALUE(dl) AS dl
  FROM (SELECT page_id, passage_no, unnest(toks) AS token, len(toks) AS dl FROM passages)
  GROUP BY 1, 2, 3
), dfs AS (
  SELECT token, COUNT(*) AS df FROM tf GROUP BY 1
), q AS (
  SELECT DISTINCT ON (session_id, seq) session_id, seq, query_text FROM session_events
  WHERE kind = 'search' AND query_text IS NOT NULL
), qt AS (
  SELECT DISTINCT session_id, seq, unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+')) AS token FROM q
), scored AS (
  SELECT qt.session_id, qt.seq, tf.page_id, tf.passage_no,
         round(SUM(ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) * tf.tf * 2.2
                   / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / s.avgdl))), 9) AS score
  FROM qt JOIN tf ON tf.token = qt.token JOIN dfs d ON d.token = qt.token CROSS JOIN stats s
  GROUP BY 1, 2, 3, 4
), pages AS (
  SELECT session_id, seq, page_id, MAX(score) AS score,
         list(passage_no ORDER BY score DESC, passage_no ASC)[1:10] AS seg_nos
  FROM scored WHERE score > 0 GROUP BY 1, 2, 3
), hits AS (
  SELECT r.session_id, r.seq, r.rank, r.page_id, u.url, r.score,
         r.seg_nos
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY session_id, seq ORDER BY score DESC, page_id ASC) AS rank
        FROM pages) r
  JOIN (SELECT DISTINCT page_id, url FROM passages) u ON u.page_id = r.page_id
  WHERE r.rank <= 10
), seg AS (
  SELECT h.session_id, h.seq, h.rank, list(ps.text ORDER BY x.i) AS segments
  FROM hits h, range(1, len(h.seg_nos) + 1) AS x(i)
  JOIN passages ps ON ps.page_id = h.page_id AND ps.passage_no = h.seg_nos[x.i]
  GROUP BY 1, 2, 3
)
, blocks AS (
  SELECT h.session_id, h.seq,
         list('SOURCE: ' || COALESCE(h.url, 'https://www.fernbank.example/help') || chr(10) || 'CONTENT: '
              || array_to_string(s.segments, ' ') ORDER BY h.rank) AS b
  FROM hits h JOIN seg s ON s.session_id = h.session_id AND s.seq = h.seq AND s.rank = h.rank
  GROUP BY 1, 2
), firsts AS (
  SELECT session_id, seq, COALESCE(url, 'https://www.fernbank.example/help') AS src, MIN(rank) AS first_rank
  FROM hits GROUP BY 1, 2, 3
), srcs AS (
  SELECT session_id, seq, list(src ORDER BY first_rank) AS srcs FROM firsts GROUP BY 1, 2
)
SELECT q.session_id, q.seq, CAST(COALESCE(len(b.b), 0) AS INTEGER) AS n_blocks,
       COALESCE(array_to_string(b.b, chr(10) || chr(10) || '---' || chr(10) || chr(10)), 'no data') AS context,
       COALESCE(c.srcs, []) AS sources
FROM q LEFT JOIN blocks b ON b.session_id = q.session_id AND b.seq = q.seq
LEFT JOIN srcs c ON c.session_id = q.session_id AND c.seq = q.seq
