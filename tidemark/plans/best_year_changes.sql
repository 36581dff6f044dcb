-- At each month's end, the series whose best years differ from the month before; every month is computed from all rows before its end.
WITH clean AS (
  SELECT trim(series_id, ' ') AS series_id, try_cast(trim(year, ' ') AS INTEGER) AS year,
         CASE WHEN regexp_full_match(trim(value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(trim(value, ' ') AS DOUBLE) END AS value,
         CAST(date_trunc('month', ingested_at) AS DATE) AS month
  FROM observations
  WHERE source_file = 'px.data.0.Current' AND series_id IS NOT NULL AND regexp_full_match(trim(year, ' '), '[+-]?[0-9]+')
),
months AS (SELECT DISTINCT series_id, month FROM clean WHERE year IS NOT NULL),
sums AS (
  SELECT m.series_id, m.month, c.year, round(sum(c.value), 6) AS total
  FROM months m JOIN clean c ON c.series_id = m.series_id AND c.month <= m.month
  WHERE c.year IS NOT NULL GROUP BY ALL
),
ranked AS (SELECT *, rank() OVER (PARTITION BY series_id, month ORDER BY total DESC NULLS LAST) AS place FROM sums),
best AS (
  SELECT month, series_id, list(year ORDER BY year) AS best_years, any_value(total) AS best_value
  FROM ranked WHERE place = 1 GROUP BY ALL
),
followed AS (
  SELECT month, series_id, best_years,
         coalesce(lag(best_years) OVER (PARTITION BY series_id ORDER BY month), []) AS previous_years, best_value
  FROM best
)
SELECT * FROM followed WHERE best_years != previous_years
