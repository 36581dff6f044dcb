-- Non-empty href of every <a> start tag outside comments and scripts, numbered per page.
WITH visible AS (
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
)
SELECT page_id, pos, href FROM links
