-- Each successful download against the bytes landed by the directory's last earlier successful run.
WITH downloads AS (SELECT * REPLACE (coalesce(content, ''::BLOB) AS content) FROM fetches),
runs AS (
  SELECT source_url, run_id, min(fetched_at) AS started, bool_and(status = 200) AS ok
  FROM downloads GROUP BY source_url, run_id
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY source_url ORDER BY started, run_id) AS seq FROM runs
),
prev AS (
  SELECT o.*, (SELECT p.run_id FROM ordered p
               WHERE p.source_url = o.source_url AND p.ok AND p.seq < o.seq
               ORDER BY p.seq DESC LIMIT 1) AS prev_ok
  FROM ordered o
),
state AS (
  SELECT run_id, name, content FROM (
    SELECT f.run_id, f.name, f.content,
           row_number() OVER (PARTITION BY f.run_id, f.name ORDER BY f.fetch_id DESC) AS rn
    FROM downloads f JOIN ordered o ON o.run_id = f.run_id
    WHERE o.ok AND f.status = 200) t
  WHERE rn = 1
),
detect AS (
  SELECT f.fetch_id, f.run_id, f.source_url, f.name, f.content,
         CASE WHEN s.name IS NULL THEN 'new'
              WHEN s.content IS DISTINCT FROM f.content THEN 'changed'
              ELSE 'unchanged' END AS action
  FROM downloads f JOIN prev p ON p.run_id = f.run_id
  LEFT JOIN state s ON s.run_id = p.prev_ok AND s.name = f.name
  WHERE f.status = 200
),
stale AS (
  SELECT p.run_id, p.source_url, s.name
  FROM prev p JOIN state s ON s.run_id = p.prev_ok
  WHERE NOT EXISTS (SELECT 1 FROM downloads f WHERE f.run_id = p.run_id AND f.name = s.name)
),
final AS (
  SELECT o.source_url, s.name, s.content,
         (SELECT d.run_id FROM detect d JOIN ordered r ON r.run_id = d.run_id
          WHERE r.ok AND d.source_url = o.source_url AND d.name = s.name AND d.action IN ('new', 'changed')
          ORDER BY r.seq DESC LIMIT 1) AS written_by
  FROM ordered o JOIN state s ON s.run_id = o.run_id
  WHERE o.ok AND o.seq = (SELECT max(seq) FROM ordered x WHERE x.source_url = o.source_url AND x.ok)
)
SELECT fetch_id, run_id, source_url, name, action FROM detect
