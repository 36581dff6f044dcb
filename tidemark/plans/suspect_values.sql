-- Values far from the median of the same period in neighbouring years, by the usual distance of their series.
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
finite AS (SELECT source_file, series_id, year, period, value FROM latest WHERE isfinite(value)),
judged AS (
  SELECT a.source_file, a.series_id, a.year, a.period, a.value, median(b.value) AS expected
  FROM finite a JOIN finite b
    ON a.source_file = b.source_file AND a.series_id = b.series_id AND a.period IS NOT DISTINCT FROM b.period
   AND abs(CAST(a.year AS BIGINT) - b.year) IN (1, 2)
  GROUP BY ALL HAVING count(*) >= 2
),
gaps AS (SELECT *, round(abs(value - expected), 6) AS gap FROM judged),
usual AS (SELECT *, median(gap) OVER (PARTITION BY source_file, series_id) AS usual_gap FROM gaps),
scored AS (SELECT *, CASE WHEN usual_gap <> 0 THEN round(gap / usual_gap, 6) END AS score FROM usual)
SELECT source_file, series_id, year, period, value, expected, usual_gap, score
FROM scored WHERE score > 5 OR (usual_gap = 0 AND gap > 0)
