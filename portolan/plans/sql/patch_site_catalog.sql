WITH s AS (SELECT name, CASE WHEN coalesce(TRY_CAST(TRY_CAST(CAST(num_datasets AS VARCHAR) AS DOUBLE) AS BIGINT), 0) >= 0 THEN coalesce(TRY_CAST(TRY_CAST(CAST(num_datasets AS VARCHAR) AS DOUBLE) AS BIGINT), 0) END AS num_datasets, CASE WHEN coalesce(TRY_CAST(TRY_CAST(CAST(num_groups AS VARCHAR) AS DOUBLE) AS BIGINT), 0) >= 0 THEN coalesce(TRY_CAST(TRY_CAST(CAST(num_groups AS VARCHAR) AS DOUBLE) AS BIGINT), 0) END AS num_groups,
    CASE WHEN coalesce(TRY_CAST(TRY_CAST(CAST(num_organizations AS VARCHAR) AS DOUBLE) AS BIGINT), 0) >= 0 THEN coalesce(TRY_CAST(TRY_CAST(CAST(num_organizations AS VARCHAR) AS DOUBLE) AS BIGINT), 0) END AS num_organizations, landed_at FROM portal_snapshots
    WHERE CAST(tstamp AS DATE) = DATE '2025-12-28' AND NOT (name IS NULL OR NOT regexp_matches(name, '[^\s\p{Z}\x{85}]'))),
l AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY landed_at DESC) AS rn FROM s) WHERE rn = 1),
c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY ord) AS rn FROM packages WHERE type = 'site' AND private = false) WHERE rn = 1)
SELECT c.package_id, c.name, l.num_datasets, l.num_groups, l.num_organizations FROM c JOIN l ON l.name = c.name
