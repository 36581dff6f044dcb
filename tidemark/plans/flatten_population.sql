-- One typed row per population record with an integer year and a population.
WITH pop_records AS (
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
)
SELECT nation_id, year, nation, population FROM pop
