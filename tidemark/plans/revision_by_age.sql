-- How far values have moved from their first publication after a number of days, by measure and unit.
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
keyed AS (SELECT * FROM clean_ser WHERE series_id <> ''),
ordered AS (
  SELECT *, count(*) OVER (PARTITION BY series_id) AS rows_seen,
         row_number() OVER (PARTITION BY series_id ORDER BY ingested_at DESC NULLS LAST,
           sector_code DESC NULLS LAST, measure_code DESC NULLS LAST, class_code DESC NULLS LAST,
           duration_code DESC NULLS LAST, footnote_codes DESC NULLS LAST, seasonal_code DESC NULLS LAST,
           series_title DESC NULLS LAST, begin_year DESC NULLS LAST, begin_period DESC NULLS LAST,
           end_year DESC NULLS LAST, end_period DESC NULLS LAST) AS rn
  FROM keyed
),
firsts AS (
  SELECT source_file, series_id, year, period, min(ingested_at) AS first_at FROM clean_obs GROUP BY ALL
),
moments AS (
  SELECT f.*, age_days, first_at + to_hours(24 * age_days) AS moment
  FROM firsts f, (VALUES (0), (90), (180), (360), (720)) ages(age_days)
),
seen AS (
  SELECT m.source_file, m.series_id, m.year, m.period, m.age_days, m.moment, o.value
  FROM moments m JOIN clean_obs o
    ON o.source_file = m.source_file AND o.series_id = m.series_id AND o.year = m.year
   AND o.period IS NOT DISTINCT FROM m.period AND o.ingested_at <= m.moment
  QUALIFY row_number() OVER (PARTITION BY m.source_file, m.series_id, m.year, m.period, m.age_days
                             ORDER BY o.ingested_at DESC, o.value DESC NULLS LAST, o.footnote_codes DESC NULLS LAST) = 1
),
pairs AS (
  SELECT s.series_id, s.age_days, s.value - f.value AS moved
  FROM seen s JOIN seen f
    ON f.age_days = 0 AND s.age_days > 0 AND f.source_file = s.source_file AND f.series_id = s.series_id
   AND f.year = s.year AND f.period IS NOT DISTINCT FROM s.period
  WHERE isfinite(s.value) AND isfinite(f.value) AND s.moment <= (SELECT max(ingested_at) FROM clean_obs)
)
SELECT c.measure_code, c.duration_code, CAST(p.age_days AS INTEGER) AS age_days, count(*) AS observations,
       count(*) FILTER (moved > 0) AS raised, count(*) FILTER (moved < 0) AS lowered, avg(abs(moved)) AS mean_abs_revision
FROM pairs p LEFT JOIN (SELECT * FROM ordered WHERE rn = 1) c USING (series_id)
GROUP BY ALL
