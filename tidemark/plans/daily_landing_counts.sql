-- Raw lines and distinct trimmed series per file and UTC day of landing.
SELECT source_file, date_trunc('day', ingested_at) AS window_start, count(*) AS lines,
       count(DISTINCT trim(series_id, ' ')) AS series
FROM observations
GROUP BY source_file, date_trunc('day', ingested_at)
