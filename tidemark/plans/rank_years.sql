-- Every year of each series ranked by its yearly sum rounded to 6 places.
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
  FROM clean_obs WHERE source_file = 'px.data.0.Current' GROUP BY series_id, year
)
SELECT series_id, year, value_sum,
       CAST(rank() OVER (PARTITION BY series_id ORDER BY round(value_sum, 6) DESC NULLS LAST) AS INTEGER) AS rank
FROM sums
