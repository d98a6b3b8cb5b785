WITH r AS (SELECT *, row_number() OVER (PARTITION BY repository_name ORDER BY tstamp DESC, landed_at DESC, stars DESC NULLS LAST) AS rn FROM repo_snapshots),
l AS (SELECT repository_name, tstamp, stars FROM r WHERE rn = 1 AND stars IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY stars DESC, repository_name ASC) AS INTEGER) AS rank, repository_name, tstamp, stars
FROM l ORDER BY stars DESC, repository_name ASC LIMIT 20
