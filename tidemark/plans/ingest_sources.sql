-- Distinct sources with their route by exact type.
SELECT DISTINCT source_type, source_url, target_path,
       CASE WHEN source_type = 'website' THEN 'website' WHEN source_type = 'api' THEN 'api' ELSE 'error' END AS route
FROM sources
