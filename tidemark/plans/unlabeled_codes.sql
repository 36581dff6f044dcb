-- Catalog codes with no row in their lookup, and how many series use each.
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
used AS (
  SELECT 'sector' AS code_kind, sector_code AS code, series_id FROM clean_ser
  UNION ALL SELECT 'measure', measure_code, series_id FROM clean_ser
  UNION ALL SELECT 'class', class_code, series_id FROM clean_ser
  UNION ALL SELECT 'duration', duration_code, series_id FROM clean_ser
  UNION ALL SELECT 'footnote', footnote_codes, series_id FROM clean_ser
  UNION ALL SELECT 'seasonal', seasonal_code, series_id FROM clean_ser
),
known AS (
  SELECT 'sector' AS code_kind, code FROM sec UNION ALL SELECT 'measure', code FROM mea
  UNION ALL SELECT 'class', code FROM cls UNION ALL SELECT 'duration', code FROM dur
  UNION ALL SELECT 'footnote', code FROM ftn UNION ALL SELECT 'seasonal', code FROM sea
)
SELECT code_kind, code, count(DISTINCT series_id) AS series_count
FROM used u
WHERE code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.code_kind = u.code_kind AND k.code = u.code)
GROUP BY code_kind, code
