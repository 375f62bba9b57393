-- Paragraph passages of plain text from pages under fernbank.example (or its subdomains).
WITH p AS (
  SELECT page_id, url, html, lower(regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:@]*@)?([^/?#:]*)', 2)) AS host
  FROM site_pages WHERE html IS NOT NULL
), q AS (
  SELECT page_id, url,
         regexp_extract_all(regexp_replace(html, '<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>|<nav\b[^>]*>.*?</nav\s*>|<footer\b[^>]*>.*?</footer\s*>', '', 'gis'),
                            '<p(?:\s[^>]*)?>(.*?)</p\s*>', 1, 'is') AS paras
  FROM p WHERE host = 'fernbank.example' OR host LIKE '%.fernbank.example'
), c AS (
  SELECT page_id, url,
         list_filter(list_transform(paras, lambda x:
           trim(regexp_replace(replace(replace(replace(replace(replace(replace(
             regexp_replace(x, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''),
             '&apos;', ''''), '&amp;', '&'), '\s+', ' ', 'g'))), lambda y: y <> '') AS texts
  FROM q
)
SELECT page_id, url, CAST(i AS INTEGER) AS passage_no, texts[i] AS text,
       CAST(len(string_split(texts[i], ' ')) AS INTEGER) AS n_words
FROM c, range(1, len(texts) + 1) AS r(i)
