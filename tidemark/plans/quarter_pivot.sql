-- Current values of the current file laid out as one column per quarter and the annual figure.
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
)
SELECT series_id, year,
       max(value) FILTER (WHERE period = 'Q01') AS q01, max(value) FILTER (WHERE period = 'Q02') AS q02,
       max(value) FILTER (WHERE period = 'Q03') AS q03, max(value) FILTER (WHERE period = 'Q04') AS q04,
       max(value) FILTER (WHERE period = 'Q05') AS q05
FROM latest WHERE source_file = 'px.data.0.Current'
GROUP BY series_id, year
