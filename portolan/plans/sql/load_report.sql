WITH s AS (SELECT b.*, NOT EXISTS (SELECT 1 FROM (SELECT * FROM repo_snapshots WHERE landed_at < TIMESTAMP '2025-07-01 00:00:00') h WHERE h.repository_name IS NOT DISTINCT FROM b.repository_name AND h.tstamp IS NOT DISTINCT FROM b.tstamp) AS is_new
FROM (SELECT * FROM repo_snapshots WHERE landed_at >= TIMESTAMP '2025-07-01 00:00:00') b)
SELECT (SELECT count(*) FROM (SELECT * FROM repo_snapshots WHERE landed_at < TIMESTAMP '2025-07-01 00:00:00')) AS existing, count(*) FILTER (WHERE is_new) AS new,
  count(*) FILTER (WHERE NOT is_new) AS duplicate, (SELECT count(*) FROM (SELECT * FROM repo_snapshots WHERE landed_at < TIMESTAMP '2025-07-01 00:00:00')) + count(*) FILTER (WHERE is_new) AS total FROM s
