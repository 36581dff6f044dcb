-- Exact number of distinct series with current observations per sector code of the current catalog.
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
clean_ser AS (
  SELECT trim(series_id, ' ') AS series_id, trim(sector_code, ' ') AS sector_code, trim(measure_code, ' ') AS measure_code,
         trim(class_code, ' ') AS class_code, trim(duration_code, ' ') AS duration_code,
         trim(footnote_codes, ' ') AS footnote_codes, trim(seasonal_code, ' ') AS seasonal_code,
         trim(series_title, ' ') AS series_title, trim(begin_year, ' ') AS begin_year,
         trim(begin_period, ' ') AS begin_period, trim(end_year, ' ') AS end_year,
         trim(end_period, ' ') AS end_period, ingested_at
  FROM series WHERE series_id IS NOT NULL
),
cat AS (
  SELECT series_id, sector_code FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ingested_at DESC NULLS LAST,
           sector_code DESC NULLS LAST, measure_code DESC NULLS LAST, class_code DESC NULLS LAST,
           duration_code DESC NULLS LAST, footnote_codes DESC NULLS LAST, seasonal_code DESC NULLS LAST,
           series_title DESC NULLS LAST, begin_year DESC NULLS LAST, begin_period DESC NULLS LAST,
           end_year DESC NULLS LAST, end_period DESC NULLS LAST) AS rn
    FROM clean_ser WHERE series_id <> '') t WHERE rn = 1
)
SELECT c.sector_code, count(DISTINCT o.series_id) AS series
FROM clean_obs o LEFT JOIN cat c ON c.series_id = o.series_id
WHERE o.source_file = 'px.data.0.Current'
GROUP BY c.sector_code
