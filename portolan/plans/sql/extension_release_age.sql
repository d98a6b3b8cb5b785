WITH r AS (SELECT *, row_number() OVER (PARTITION BY repository_name ORDER BY tstamp DESC, landed_at DESC, latest_release DESC NULLS LAST, release_date DESC NULLS LAST) AS rn FROM repo_snapshots),
l AS (SELECT repository_name, tstamp, latest_release, CAST(try_strptime(NULLIF(regexp_extract(release_date, '^(\d{4}-\d{1,2}-\d{1,2})($|[T ])', 1), ''), '%Y-%m-%d') AS DATE) AS release_date FROM r WHERE rn = 1)
SELECT repository_name, tstamp, latest_release, release_date, CAST(tstamp - release_date AS INTEGER) AS days_since_release FROM l
