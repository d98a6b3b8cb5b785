WITH s AS (SELECT *, regexp_replace(url, '/+$', '') AS portal_url FROM portal_snapshots),
r AS (SELECT *, row_number() OVER (PARTITION BY portal_url, tstamp ORDER BY landed_at DESC, ckan_version DESC NULLS LAST, num_datasets DESC NULLS LAST) AS rn FROM s),
k AS (SELECT portal_url, tstamp, NOT (ckan_version IS NULL AND num_datasets = 0) AS up FROM r WHERE rn = 1),
m AS (SELECT *, max(CASE WHEN up THEN tstamp END) OVER (PARTITION BY portal_url) AS last_reachable FROM k)
SELECT portal_url, max(tstamp) AS last_seen, max(last_reachable) AS last_reachable, min(tstamp) AS down_since, count(*) AS unreachable_runs
FROM m WHERE NOT up AND (last_reachable IS NULL OR tstamp > last_reachable) GROUP BY portal_url
