SELECT tstamp, repository_name, url, forks_count, total_releases, latest_release, CAST(try_strptime(NULLIF(regexp_extract(release_date, '^(\d{4}-\d{1,2}-\d{1,2})($|[T ])', 1), ''), '%Y-%m-%d') AS DATE) AS release_date, stars, open_issues, contributors_count, discussions FROM (SELECT * FROM repo_snapshots WHERE landed_at < TIMESTAMP '2025-07-01 00:00:00') h
UNION ALL
SELECT tstamp, repository_name, url, forks_count, total_releases, latest_release, CAST(try_strptime(NULLIF(regexp_extract(release_date, '^(\d{4}-\d{1,2}-\d{1,2})($|[T ])', 1), ''), '%Y-%m-%d') AS DATE) AS release_date, stars, open_issues, contributors_count, discussions FROM (SELECT * FROM repo_snapshots WHERE landed_at >= TIMESTAMP '2025-07-01 00:00:00') b
WHERE NOT EXISTS (SELECT 1 FROM (SELECT * FROM repo_snapshots WHERE landed_at < TIMESTAMP '2025-07-01 00:00:00') h WHERE h.repository_name IS NOT DISTINCT FROM b.repository_name AND h.tstamp IS NOT DISTINCT FROM b.tstamp)
