WITH s AS (SELECT *, regexp_replace(url, '/+$', '') AS portal_url FROM portal_snapshots WHERE NOT (ckan_version IS NULL AND num_datasets = 0)),
l AS (SELECT *, row_number() OVER (PARTITION BY portal_url ORDER BY tstamp DESC, landed_at DESC, url DESC) AS rn FROM s),
v AS (SELECT *, TRY_CAST(regexp_extract(ckan_version, '^(\d+)\.(\d+)', 1) AS BIGINT) AS a,
             TRY_CAST(regexp_extract(ckan_version, '^(\d+)\.(\d+)', 2) AS BIGINT) AS b FROM l WHERE rn = 1)
SELECT portal_url, ckan_version, a || '.' || b AS release_line,
  (SELECT count(*) FROM (SELECT DISTINCT a, b FROM v WHERE a IS NOT NULL AND b IS NOT NULL) n WHERE (n.a, n.b) > (v.a, v.b)) AS lines_behind,
  num_datasets, tstamp
FROM v WHERE a IS NOT NULL AND b IS NOT NULL
