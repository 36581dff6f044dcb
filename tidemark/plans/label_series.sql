-- Current catalog rows with each code replaced by its lookup label.
WITH clean_ser AS (
  SELECT trim(series_id, ' ') AS series_id, trim(sector_code, ' ') AS sector_code,
         trim(measure_code, ' ') AS measure_code, trim(class_code, ' ') AS class_code,
         trim(duration_code, ' ') AS duration_code, trim(footnote_codes, ' ') AS footnote_codes,
         trim(seasonal_code, ' ') AS seasonal_code, trim(series_title, ' ') AS series_title,
         trim(begin_year, ' ') AS begin_year, trim(begin_period, ' ') AS begin_period,
         trim(end_year, ' ') AS end_year, trim(end_period, ' ') AS end_period, ingested_at
  FROM series WHERE series_id IS NOT NULL
),
sec AS (SELECT trim(sector_code, ' ') AS code, trim(sector_name, ' ') AS label FROM px_sector),
mea AS (SELECT trim(measure_code, ' ') AS code, trim(measure_text, ' ') AS label FROM px_measure),
cls AS (SELECT trim(class_code, ' ') AS code, trim(class_text, ' ') AS label FROM px_class),
dur AS (SELECT trim(duration_code, ' ') AS code, trim(duration_text, ' ') AS label FROM px_duration),
ftn AS (SELECT trim(footnote_code, ' ') AS code, trim(footnote_text, ' ') AS label FROM px_footnote),
sea AS (SELECT trim(Seasonal_code, ' ') AS code, trim(Seasonal_text, ' ') AS label FROM px_seasonal),
keyed AS (SELECT * FROM clean_ser WHERE series_id <> ''),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ingested_at DESC NULLS LAST,
           sector_code DESC NULLS LAST, measure_code DESC NULLS LAST, class_code DESC NULLS LAST,
           duration_code DESC NULLS LAST, footnote_codes DESC NULLS LAST, seasonal_code DESC NULLS LAST,
           series_title DESC NULLS LAST, begin_year DESC NULLS LAST, begin_period DESC NULLS LAST,
           end_year DESC NULLS LAST, end_period DESC NULLS LAST) AS rn
    FROM keyed) t WHERE rn = 1
)
SELECT c.series_id, c.series_title, sec.label AS sector_name, mea.label AS measure_text,
       cls.label AS class_text, dur.label AS duration_text, ftn.label AS footnote_text,
       sea.label AS seasonal_text
FROM cur c
LEFT JOIN sec ON sec.code = c.sector_code
LEFT JOIN mea ON mea.code = c.measure_code
LEFT JOIN cls ON cls.code = c.class_code
LEFT JOIN dur ON dur.code = c.duration_code
LEFT JOIN ftn ON ftn.code = c.footnote_codes
LEFT JOIN sea ON sea.code = c.seasonal_code
