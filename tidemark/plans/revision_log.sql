-- Current-file keys landed with two or more distinct values: first and last value and landing counts.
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
cur AS (SELECT * FROM clean_obs WHERE source_file = 'px.data.0.Current'),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, year, period
                               ORDER BY ingested_at, value NULLS FIRST, footnote_codes NULLS FIRST) AS rn_first,
            row_number() OVER (PARTITION BY series_id, year, period
                               ORDER BY ingested_at DESC, value DESC NULLS LAST, footnote_codes DESC NULLS LAST) AS rn_last
  FROM cur
)
SELECT series_id, year, period,
       max(value) FILTER (WHERE rn_first = 1) AS first_value,
       max(value) FILTER (WHERE rn_last = 1) AS last_value,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       count(*) AS landings, min(ingested_at) AS first_at, max(ingested_at) AS last_at
FROM ordered
GROUP BY series_id, year, period
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) >= 2
