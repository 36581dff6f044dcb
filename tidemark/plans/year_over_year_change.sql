-- Current full-history value against the same series and period one year earlier; a NULL period is one key.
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
latest AS (
  SELECT * FROM (
    SELECT source_file, series_id, year, period, value, footnote_codes, ingested_at,
           count(*) OVER (PARTITION BY source_file, series_id, year, period) AS revisions,
           row_number() OVER (PARTITION BY source_file, series_id, year, period
                              ORDER BY ingested_at DESC, value DESC NULLS LAST, footnote_codes DESC NULLS LAST) AS rn
    FROM clean_obs) t
  WHERE rn = 1
),
a AS (SELECT * FROM latest WHERE source_file = 'px.data.1.AllData')
SELECT c.series_id, c.period, c.year, c.value, p.value AS previous_value, c.value - p.value AS change
FROM a c LEFT JOIN a p
  ON p.series_id = c.series_id AND p.period IS NOT DISTINCT FROM c.period AND p.year = c.year - 1
