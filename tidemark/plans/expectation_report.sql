-- Rows checked and failing per table and rule, before any row is dropped.
WITH typed_obs AS (
  SELECT trim(series_id, ' ') AS series_id,
         CASE WHEN regexp_full_match(trim(year, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(year, ' ') AS INTEGER) END AS year,
         source_file
  FROM observations
),
pop_records AS (
  SELECT d.doc_id, d.fetched_at, d.source_url, r.pos, r.rec
  FROM population_docs d,
       LATERAL (
         SELECT CASE
                  WHEN NOT json_valid(d.body) OR json_type(d.body) <> 'OBJECT' THEN NULL
                  WHEN json_type(d.body, '$.data') = 'ARRAY' THEN json_extract(d.body, '$.data')
                  WHEN json_type(d.body, '$.data') = 'OBJECT' THEN json_array(json_extract(d.body, '$.data'))
                END AS arr
       ) a,
       LATERAL (SELECT generate_subscripts(json_extract(a.arr, '$[*]'), 1) - 1 AS pos,
                       unnest(json_extract(a.arr, '$[*]')) AS rec) r
),
pop_typed AS (
  SELECT doc_id, fetched_at, source_url, pos,
         json_extract_string(rec, '$."Nation ID"') AS nation_id,
         json_extract_string(rec, '$.Nation') AS nation,
         CASE WHEN json_type(rec, '$.Year') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(rec, '$.Year') AS INTEGER) END AS year,
         CASE WHEN json_type(rec, '$.Population') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(rec, '$.Population') AS DOUBLE) END AS population_value
  FROM pop_records
),
pop AS (
  SELECT doc_id, fetched_at, source_url, pos, nation_id, nation, year,
         CAST(trunc(population_value) AS BIGINT) AS population
  FROM pop_typed WHERE year IS NOT NULL AND population_value IS NOT NULL
),
facts AS (
  SELECT CASE source_file WHEN 'px.data.0.Current' THEN 'pr_data_current' ELSE 'pr_data_alldata' END AS table_name,
         count(*) AS checked_rows,
         count(*) FILTER (WHERE series_id IS NULL) AS sid_failed,
         count(*) FILTER (WHERE year IS NULL) AS year_failed
  FROM typed_obs WHERE source_file IN ('px.data.0.Current', 'px.data.1.AllData')
  GROUP BY 1
),
tables AS (SELECT * FROM (VALUES ('pr_data_current'), ('pr_data_alldata')) v(table_name)),
f AS (
  SELECT t.table_name, coalesce(checked_rows, 0) AS checked_rows, coalesce(sid_failed, 0) AS sid_failed,
         coalesce(year_failed, 0) AS year_failed
  FROM tables t LEFT JOIN facts USING (table_name)
)
SELECT table_name, 'series_id_not_null' AS rule, CAST(checked_rows AS BIGINT) AS checked_rows, CAST(sid_failed AS BIGINT) AS failed_rows FROM f
UNION ALL SELECT table_name, 'year_not_null', checked_rows, year_failed FROM f
UNION ALL SELECT 'pr_series', 'series_id_not_null', count(*), count(*) FILTER (WHERE series_id IS NULL) FROM series
UNION ALL SELECT 'population', 'year_not_null', count(*), count(*) FILTER (WHERE year IS NULL) FROM pop_typed
UNION ALL SELECT 'population', 'population_not_null', count(*),
                 count(*) FILTER (WHERE population_value IS NULL) FROM pop_typed
