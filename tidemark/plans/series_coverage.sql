-- Year range, distinct and missing years, and rows of each series in the full-history file.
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
)
SELECT series_id, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS years,
       CAST(max(year) - min(year) + 1 - count(DISTINCT year) AS BIGINT) AS missing_years, count(*) AS rows
FROM clean_obs WHERE source_file = 'px.data.1.AllData'
GROUP BY series_id
