-- Versions of each series' catalog attributes with their validity span.
WITH clean_ser AS (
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
  SELECT *, row_number() OVER w AS rn,
         lag(struct_pack(sector_code, measure_code, class_code, duration_code, footnote_codes, seasonal_code,
             series_title, begin_year, begin_period, end_year, end_period)) OVER w AS prev
  FROM keyed
  WINDOW w AS (PARTITION BY series_id ORDER BY ingested_at, sector_code NULLS FIRST, measure_code NULLS FIRST,
               class_code NULLS FIRST, duration_code NULLS FIRST, footnote_codes NULLS FIRST,
               seasonal_code NULLS FIRST, series_title NULLS FIRST, begin_year NULLS FIRST,
               begin_period NULLS FIRST, end_year NULLS FIRST, end_period NULLS FIRST)
),
starts AS (
  SELECT * FROM ordered
  WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack(sector_code, measure_code, class_code, duration_code,
        footnote_codes, seasonal_code, series_title, begin_year, begin_period, end_year, end_period)
),
versions AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY series_id ORDER BY rn) AS INTEGER) AS version FROM starts
)
SELECT series_id, version, sector_code, measure_code, class_code, duration_code, footnote_codes,
       seasonal_code, series_title, begin_year, begin_period, end_year, end_period,
       ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY series_id ORDER BY version) AS valid_to
FROM versions
