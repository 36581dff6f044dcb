-- The year that splits each series' yearly means into the two best straight lines.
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
points AS (
  SELECT series_id, year, avg(value) AS value FROM latest
  WHERE source_file = 'px.data.1.AllData' AND period IN ('Q01', 'Q02', 'Q03', 'Q04') AND isfinite(value)
  GROUP BY series_id, year
),
sides AS (
  SELECT c.series_id, c.year AS break_year, p.year > c.year AS later, count(*) AS n,
         regr_slope(p.value, p.year) AS slope,
         regr_syy(p.value, p.year) - CASE WHEN count(*) > 1 THEN regr_sxy(p.value, p.year) ^ 2 / regr_sxx(p.value, p.year) ELSE 0 END AS errors,
         sum(p.value * p.value) AS squares
  FROM points c JOIN points p USING (series_id) GROUP BY ALL
),
splits AS (
  SELECT series_id, break_year, sum(n) AS points, sum(errors) AS errors, sum(squares) AS squares,
         max(slope) FILTER (NOT later) AS slope_before, max(slope) FILTER (later) AS slope_after
  FROM sides GROUP BY series_id, break_year HAVING count(*) = 2 AND min(n) >= 3
),
close AS (SELECT * FROM splits QUALIFY errors <= min(errors) OVER (PARTITION BY series_id) + 1e-10 * squares)
SELECT series_id, CAST(points AS BIGINT) AS points, break_year, round(slope_before, 9) AS slope_before, round(slope_after, 9) AS slope_after
FROM close QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY break_year) = 1
