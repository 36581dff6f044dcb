-- Runs whose listing page failed or that have failed downloads.
WITH bad AS (SELECT run_id, count(*) AS n FROM fetches WHERE status <> 200 GROUP BY run_id)
SELECT l.run_id, l.listing_url AS source_url, l.status AS listing_status, CAST(coalesce(b.n, 0) AS BIGINT) AS failed_files
FROM listings l LEFT JOIN bad b ON b.run_id = l.run_id
WHERE l.status <> 200 OR b.n IS NOT NULL
