-- Raw observation lines failing a fact rule, with the failed rule names.
WITH typed AS (
  SELECT *, trim(series_id, ' ') AS sid,
         CASE WHEN regexp_full_match(trim(year, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(year, ' ') AS INTEGER) END AS y
  FROM observations
)
SELECT series_id, year, period, value, footnote_codes, source_file, ingested_at,
       list_filter([CASE WHEN sid IS NULL THEN 'series_id_not_null' END,
                    CASE WHEN y IS NULL THEN 'year_not_null' END], lambda x: x IS NOT NULL) AS failed_rules
FROM typed WHERE sid IS NULL OR y IS NULL
