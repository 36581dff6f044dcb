-- The series catalog, every text column trimmed, rows with a series id.
WITH clean_ser AS (
  SELECT trim(series_id, ' ') AS series_id, trim(sector_code, ' ') AS sector_code,
         trim(measure_code, ' ') AS measure_code, trim(class_code, ' ') AS class_code,
         trim(duration_code, ' ') AS duration_code, trim(footnote_codes, ' ') AS footnote_codes,
         trim(seasonal_code, ' ') AS seasonal_code, trim(series_title, ' ') AS series_title,
         trim(begin_year, ' ') AS begin_year, trim(begin_period, ' ') AS begin_period,
         trim(end_year, ' ') AS end_year, trim(end_period, ' ') AS end_period, ingested_at
  FROM series WHERE series_id IS NOT NULL
)
SELECT series_id, sector_code, measure_code, class_code, duration_code, footnote_codes, seasonal_code,
       series_title, begin_year, begin_period, end_year, end_period
FROM clean_ser
