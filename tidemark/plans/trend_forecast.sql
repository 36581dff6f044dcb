-- Least-squares line through each series' full-history yearly sums, projected one year ahead.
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
sums AS (
  SELECT series_id, year, sum(value) AS value_sum
  FROM clean_obs WHERE source_file = 'px.data.1.AllData' GROUP BY series_id, year
),
fit AS (
  SELECT series_id, count(*) AS points, count(DISTINCT year) AS years,
         regr_slope(value_sum, year) AS slope, regr_intercept(value_sum, year) AS intercept,
         CAST(max(year) + 1 AS INTEGER) AS next_year
  FROM sums WHERE value_sum IS NOT NULL GROUP BY series_id
)
SELECT series_id, points, slope, intercept, next_year, intercept + slope * next_year AS forecast
FROM fit WHERE points >= 3 AND years >= 2
