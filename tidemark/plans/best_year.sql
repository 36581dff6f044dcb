-- Best year(s) per series: yearly sums of one fact file, ranked on sums
-- rounded to 6 places with ties kept, labelled through the catalog.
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
sums AS (
  SELECT series_id, year, sum(value) AS value_sum
  FROM clean_obs WHERE source_file = 'px.data.0.Current' GROUP BY series_id, year
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY series_id ORDER BY round(value_sum, 6) DESC NULLS LAST) AS rnk
  FROM sums
)
SELECT r.series_id, r.year AS best_year, r.value_sum AS value,
       sec.label AS sector_name, mea.label AS measure_text,
       coalesce(ftn.label, 'Unknown') AS footnote, cls.label AS class_text,
       dur.label AS duration_text, coalesce(sea.label, 'Unknown') AS seasonal
FROM ranked r
LEFT JOIN clean_ser s ON s.series_id = r.series_id
LEFT JOIN sec ON sec.code = s.sector_code
LEFT JOIN mea ON mea.code = s.measure_code
LEFT JOIN cls ON cls.code = s.class_code
LEFT JOIN dur ON dur.code = s.duration_code
LEFT JOIN ftn ON ftn.code = s.footnote_codes
LEFT JOIN sea ON sea.code = s.sector_code
WHERE r.rnk = 1
