WITH f AS (SELECT repository_name, tstamp, min(landed_at) AS first FROM repo_snapshots GROUP BY ALL)
SELECT r.tstamp, r.repository_name, url, forks_count, total_releases, latest_release, CAST(try_strptime(NULLIF(regexp_extract(r.release_date, '^(\d{4}-\d{1,2}-\d{1,2})($|[T ])', 1), ''), '%Y-%m-%d') AS DATE) AS release_date, stars, open_issues, contributors_count, discussions, r.landed_at
FROM repo_snapshots r JOIN f ON r.repository_name IS NOT DISTINCT FROM f.repository_name AND r.tstamp = f.tstamp AND r.landed_at = f.first
