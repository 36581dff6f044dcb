-- Quarters missing inside each series' first-to-last quarter span in the current file.
WITH clean_obs AS (
  SELECT * FROM (
    SELECT trim(series_id, ' ') AS series_id,
           CASE WHEN regexp_full_match(trim(year, ' '), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(year, ' ') AS INTEGER) END AS year,
           trim(period, ' ') AS period,
           CASE WHEN regexp_full_match(trim(value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(value, ' ') AS DOUBLE) END AS value,
           trim(footnote_codes, ' ') AS footnote_codes,
           source_file,
           ingested_at
    FROM observations) t
  WHERE series_id IS NOT NULL AND year IS NOT NULL
),
q AS (
  SELECT series_id, CAST(year AS BIGINT) * 4 + CAST(substr(period, 3, 1) AS BIGINT) - 1 AS q
  FROM clean_obs
  WHERE source_file = 'px.data.0.Current' AND period IN ('Q01', 'Q02', 'Q03', 'Q04')
),
per AS (
  SELECT series_id, min(q) AS first, max(q) AS last, count(DISTINCT q) AS quarters, count(*) AS rows
  FROM q GROUP BY series_id
)
SELECT series_id, CAST(floor(first / 4) AS INTEGER) AS first_year, CAST(first % 4 + 1 AS INTEGER) AS first_quarter,
       CAST(floor(last / 4) AS INTEGER) AS last_year, CAST(last % 4 + 1 AS INTEGER) AS last_quarter,
       quarters, CAST(last - first + 1 - quarters AS BIGINT) AS missing_quarters, rows
FROM per
