WITH p AS (SELECT regexp_replace(url, '/+$', '') AS k, num_datasets AS v, CAST(tstamp AS TIMESTAMP) AS t, landed_at AS l, url AS u,
             NOT (ckan_version IS NULL AND num_datasets = 0) AS known, 'p' AS kind FROM portal_snapshots),
r AS (SELECT lower(repository_name) AS k, stars AS v, CAST(tstamp AS TIMESTAMP) AS t, landed_at AS l, repository_name AS u,
             stars IS NOT NULL AS known, 'r' AS kind FROM repo_snapshots),
a AS (SELECT *, CAST(t AS DATE) - CAST(dayofweek(t) AS INTEGER) AS week FROM (SELECT * FROM p UNION ALL SELECT * FROM r)),
w AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM a),
l AS (SELECT w.week, kind, k, arg_max(v, (t, l, u)) AS v FROM w JOIN a ON a.week <= w.week AND a.known GROUP BY ALL)
SELECT w.week, count(*) FILTER (kind = 'p') AS portals, CAST(coalesce(sum(v) FILTER (kind = 'p'), 0) AS BIGINT) AS datasets,
  count(*) FILTER (kind = 'r') AS repositories, CAST(coalesce(sum(v) FILTER (kind = 'r'), 0) AS BIGINT) AS stars
FROM w LEFT JOIN l ON l.week = w.week GROUP BY w.week
