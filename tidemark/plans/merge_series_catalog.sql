-- Latest landing of each series in the catalog, ties broken by the row's columns in order.
WITH clean_ser AS (
  SELECT trim(series_id, ' ') AS series_id, trim(sector_code, ' ') AS sector_code,
         trim(measure_code, ' ') AS measure_code, trim(class_code, ' ') AS class_code,
         trim(duration_code, ' ') AS duration_code, trim(footnote_codes, ' ') AS footnote_codes,
         trim(seasonal_code, ' ') AS seasonal_code, trim(series_title, ' ') AS series_title,
         trim(begin_year, ' ') AS begin_year, trim(begin_period, ' ') AS begin_period,
         trim(end_year, ' ') AS end_year, trim(end_period, ' ') AS end_period, ingested_at
  FROM series WHERE series_id IS NOT NULL
),
keyed AS (SELECT * FROM clean_ser WHERE series_id <> ''),
ordered AS (
  SELECT *, count(*) OVER (PARTITION BY series_id) AS rows_seen,
         row_number() OVER (PARTITION BY series_id ORDER BY ingested_at DESC NULLS LAST,
           sector_code DESC NULLS LAST, measure_code DESC NULLS LAST, class_code DESC NULLS LAST,
           duration_code DESC NULLS LAST, footnote_codes DESC NULLS LAST, seasonal_code DESC NULLS LAST,
           series_title DESC NULLS LAST, begin_year DESC NULLS LAST, begin_period DESC NULLS LAST,
           end_year DESC NULLS LAST, end_period DESC NULLS LAST) AS rn
  FROM keyed
)
SELECT series_id, sector_code, measure_code, class_code, duration_code, footnote_codes, seasonal_code,
       series_title, begin_year, begin_period, end_year, end_period, ingested_at, rows_seen
FROM ordered WHERE rn = 1
