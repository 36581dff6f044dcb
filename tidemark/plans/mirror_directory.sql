-- The directory mirror run by run from listing pages and their downloads.
WITH downloads AS (SELECT * REPLACE (coalesce(content, ''::BLOB) AS content) FROM fetches),
visible AS (
  SELECT page_id, run_id, listing_url, status,
         regexp_replace(html, '(?is)<!--.*?(-->|$)|<script[\s/>].*?(</script\s*>|$)', ' ', 'g') AS html
  FROM listings WHERE html IS NOT NULL
),
tags AS (
  SELECT page_id, run_id, listing_url, status,
         regexp_extract_all(html, '(?is)<a[\s/>](?:"[^"]*"|''[^'']*''|[^''">])*>', 0) AS tags
  FROM visible
),
tag_rows AS (
  SELECT page_id, run_id, listing_url, status, generate_subscripts(tags, 1) AS tag_no, tags FROM tags
),
attrs AS (
  SELECT page_id, run_id, listing_url, status, tag_no,
         regexp_extract_all(substr(tags[tag_no], 3), '(?s)([^\s"''>/=]+)(?:\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+))?', 1) AS names,
         regexp_extract_all(substr(tags[tag_no], 3), '(?s)([^\s"''>/=]+)(?:\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+))?', 2) AS vals
  FROM tag_rows
),
first_href AS (
  SELECT page_id, run_id, listing_url, status, tag_no,
         vals[list_position(list_transform(names, lambda n: lower(n)), 'href')] AS raw
  FROM attrs
  WHERE list_position(list_transform(names, lambda n: lower(n)), 'href') > 0
),
hrefs AS (
  SELECT page_id, run_id, listing_url, status, tag_no,
         CASE WHEN raw[1] IN ('"', '''') THEN raw[2:length(raw) - 1] ELSE raw END AS href
  FROM first_href
),
links AS (
  SELECT page_id, run_id, listing_url, status,
         CAST(row_number() OVER (PARTITION BY page_id ORDER BY tag_no) - 1 AS INTEGER) AS pos, href
  FROM hrefs WHERE length(href) > 0
),
prefixed AS (
  SELECT *, regexp_extract(listing_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(/.*)?$', 1) AS prefix
  FROM links WHERE status = 200
),
listed AS (
  SELECT DISTINCT run_id, substr(href, length(prefix) + 1) AS name
  FROM prefixed
  WHERE length(prefix) > 0 AND starts_with(href, prefix) AND NOT ends_with(href, '/')
),
got AS (
  SELECT run_id, name, content FROM (
    SELECT run_id, name, content,
           row_number() OVER (PARTITION BY run_id, name ORDER BY fetch_id DESC) AS rn
    FROM downloads WHERE status = 200) t
  WHERE rn = 1
),
run_files AS (
  SELECT l.run_id, l.name, g.content, g.run_id IS NOT NULL AS fetched
  FROM listed l LEFT JOIN got g ON g.run_id = l.run_id AND g.name = l.name
),
runs AS (
  SELECT p.listing_url AS source_url, p.run_id, p.fetched_at, p.page_id,
         p.status = 200 AND coalesce(c.n, 0) > 0 AND c.n = c.ok AS ok
  FROM listings p
  LEFT JOIN (SELECT run_id, count(*) AS n, count(*) FILTER (WHERE fetched) AS ok FROM run_files GROUP BY run_id) c
    ON c.run_id = p.run_id
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY source_url ORDER BY fetched_at, page_id) AS seq FROM runs
),
prev AS (
  SELECT o.*, (SELECT p.run_id FROM ordered p
               WHERE p.source_url = o.source_url AND p.ok AND p.seq < o.seq
               ORDER BY p.seq DESC LIMIT 1) AS prev_ok
  FROM ordered o
),
state AS (SELECT f.run_id, f.name, f.content FROM run_files f JOIN ordered o ON o.run_id = f.run_id WHERE o.ok)
SELECT run_id, source_url, NULL::VARCHAR AS name, 'failed' AS action, NULL::BIGINT AS bytes FROM prev WHERE NOT ok
UNION ALL
SELECT f.run_id, p.source_url, f.name,
       CASE WHEN f.name LIKE '%/%' OR f.name IN ('.', '..') THEN 'rejected'
            WHEN s.name IS NULL THEN 'new'
            WHEN s.content IS DISTINCT FROM f.content THEN 'changed'
            ELSE 'unchanged' END,
       CAST(octet_length(f.content) AS BIGINT)
FROM state f JOIN prev p ON p.run_id = f.run_id
LEFT JOIN state s ON s.run_id = p.prev_ok AND s.name = f.name
UNION ALL
SELECT p.run_id, p.source_url, s.name, 'removed', NULL::BIGINT
FROM prev p JOIN state s ON s.run_id = p.prev_ok
WHERE p.ok AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.run_id = p.run_id AND l.name = s.name)
