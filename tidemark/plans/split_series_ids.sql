-- Ids with observations that differ only in white space of any kind or in the case of a to z.
WITH ids AS (
  SELECT trim(series_id, ' ') AS series_id, count(*) AS rows
  FROM observations
  WHERE series_id IS NOT NULL AND regexp_full_match(trim(year, ' '), '[+-]?[0-9]+') AND try_cast(trim(year, ' ') AS INTEGER) IS NOT NULL
  GROUP BY ALL
),
plain AS (
  SELECT translate(regexp_replace(series_id, '[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'),
                   'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain_id, *
  FROM ids
)
SELECT plain_id, series_id, rows, series_id IN (SELECT trim(series_id, ' ') FROM series WHERE series_id IS NOT NULL) AS in_catalog
FROM plain QUALIFY count(*) OVER (PARTITION BY plain_id) > 1
