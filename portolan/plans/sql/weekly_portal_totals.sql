WITH s AS (SELECT *, regexp_replace(url, '/+$', '') AS portal_url, (CAST(tstamp AS DATE) - CAST(dayofweek(tstamp) AS INTEGER)) AS week FROM portal_snapshots),
r AS (SELECT *, row_number() OVER (PARTITION BY week, portal_url ORDER BY tstamp DESC, landed_at DESC, ckan_version DESC NULLS LAST, num_datasets DESC NULLS LAST) AS rn FROM s),
l AS (SELECT *, (ckan_version IS NOT NULL OR num_datasets > 0) AS up FROM r WHERE rn = 1)
SELECT week, count(*) AS portals, count(*) FILTER (WHERE up) AS reachable,
  CAST(coalesce(sum(num_datasets) FILTER (WHERE up), 0) AS BIGINT) AS total_datasets FROM l GROUP BY week
