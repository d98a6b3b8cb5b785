WITH s AS (SELECT *, regexp_replace(url, '/+$', '') AS portal_url FROM portal_snapshots WHERE NOT (ckan_version IS NULL AND num_datasets = 0)),
k AS (SELECT portal_url, tstamp, arg_max(num_datasets, landed_at) AS num_datasets FROM
        (SELECT portal_url, tstamp, landed_at, max(num_datasets) AS num_datasets FROM s GROUP BY ALL) GROUP BY ALL)
SELECT portal_url, tstamp, num_datasets,
  lag(tstamp) OVER w AS prev_tstamp, num_datasets - lag(num_datasets) OVER w AS dataset_delta
FROM k WINDOW w AS (PARTITION BY portal_url ORDER BY tstamp)
