WITH s AS (SELECT *, regexp_replace(url, '/+$', '') AS portal_url FROM portal_snapshots WHERE NOT (ckan_version IS NULL AND num_datasets = 0)),
r AS (SELECT *, row_number() OVER (PARTITION BY portal_url ORDER BY tstamp DESC, landed_at DESC, name DESC NULLS LAST, num_datasets DESC NULLS LAST, num_groups DESC NULLS LAST, num_organizations DESC NULLS LAST, ckan_version DESC NULLS LAST) AS rn FROM s),
l AS (SELECT * FROM r WHERE rn = 1)
SELECT ckan_version, count(*) AS n_portals, count(*) / (SELECT count(*) FROM l) AS share FROM l GROUP BY ckan_version
