-- Lookup codes occurring in more than one row after trimming, with their spellings and labels.
WITH rows AS (
  SELECT 'px_sector' AS lookup, sector_code AS raw_code, trim(sector_code, ' ') AS code, trim(sector_name, ' ') AS label FROM px_sector
  UNION ALL SELECT 'px_measure', measure_code, trim(measure_code, ' '), trim(measure_text, ' ') FROM px_measure
  UNION ALL SELECT 'px_class', class_code, trim(class_code, ' '), trim(class_text, ' ') FROM px_class
  UNION ALL SELECT 'px_duration', duration_code, trim(duration_code, ' '), trim(duration_text, ' ') FROM px_duration
  UNION ALL SELECT 'px_footnote', footnote_code, trim(footnote_code, ' '), trim(footnote_text, ' ') FROM px_footnote
  UNION ALL SELECT 'px_seasonal', Seasonal_code, trim(Seasonal_code, ' '), trim(Seasonal_text, ' ') FROM px_seasonal
)
SELECT lookup, code, count(*) AS rows, count(DISTINCT raw_code) AS spellings, count(DISTINCT label) AS labels
FROM rows GROUP BY lookup, code HAVING count(*) > 1
