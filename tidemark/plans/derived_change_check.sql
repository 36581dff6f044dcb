-- Published percent changes beside those that the index series of equal codes gives.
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
catalog AS (SELECT * FROM ordered WHERE rn = 1),
history AS (
  SELECT series_id, year, period, value, CAST(year AS BIGINT) * 4 + CAST(period[3:3] AS INTEGER) AS quarter
  FROM latest WHERE source_file = 'px.data.1.AllData' AND period IN ('Q01', 'Q02', 'Q03', 'Q04')
),
changes AS (
  SELECT c.series_id, c.duration_code,
         (SELECT min(i.series_id) FROM catalog i
          WHERE i.duration_code = '0' AND i.sector_code = c.sector_code AND i.measure_code = c.measure_code
            AND i.class_code = c.class_code AND i.seasonal_code = c.seasonal_code) AS index_series_id
  FROM catalog c WHERE c.duration_code IN ('1', '2')
)
SELECT h.series_id, h.year, h.period, c.duration_code, h.value, c.index_series_id,
       CASE WHEN isfinite(n.value) AND n.value > 0 AND isfinite(b.value) AND b.value > 0
            THEN 100 * (pow(n.value / b.value, CASE c.duration_code WHEN '1' THEN 4 ELSE 1 END) - 1) END AS recomputed
FROM history h
JOIN changes c USING (series_id)
LEFT JOIN history n ON n.series_id = c.index_series_id AND n.quarter = h.quarter
LEFT JOIN history b ON b.series_id = c.index_series_id AND b.quarter = h.quarter - CASE c.duration_code WHEN '1' THEN 1 ELSE 4 END
WHERE h.value IS NOT NULL
