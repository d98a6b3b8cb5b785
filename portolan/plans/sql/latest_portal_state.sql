WITH s AS (SELECT *, regexp_replace(url, '/+$', '') AS portal_url FROM portal_snapshots),
r AS (SELECT *, row_number() OVER (PARTITION BY portal_url ORDER BY tstamp DESC, landed_at DESC, name DESC NULLS LAST, num_datasets DESC NULLS LAST, num_groups DESC NULLS LAST, num_organizations DESC NULLS LAST, ckan_version DESC NULLS LAST) AS rn FROM s)
SELECT portal_url, tstamp, name, num_datasets, num_groups, num_organizations, ckan_version, extensions,
  NOT (ckan_version IS NULL AND num_datasets = 0) AS reachable FROM r WHERE rn = 1
