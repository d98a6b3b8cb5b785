WITH o AS (SELECT *, CASE WHEN contains(catalog_url, '/extension/') THEN split_part(catalog_url, '/extension/', -1) END AS pname FROM (SELECT github_url, arg_max(package_id, ord) AS package_id, arg_max(catalog_url, ord) AS catalog_url
  FROM (SELECT package_id, name, 'https://catalog.example.org/extension/' || name AS catalog_url,
  coalesce(NULLIF(regexp_replace(regexp_replace(regexp_replace(regexp_extract(coalesce(url, ''), '(https?://github\.com/[A-Za-z0-9_.\-]+/[A-Za-z0-9_.\-]+/?)', 1, 'i'), '/+$', ''), '\.git$', ''), '^http://github\.com', 'https://github.com'), ''), NULLIF(regexp_replace(regexp_replace(regexp_replace(regexp_extract(coalesce(notes, ''), '(https?://github\.com/[A-Za-z0-9_.\-]+/[A-Za-z0-9_.\-]+/?)', 1, 'i'), '/+$', ''), '\.git$', ''), '^http://github\.com', 'https://github.com'), ''), NULLIF(regexp_replace(regexp_replace(regexp_replace(regexp_extract(coalesce(array_to_string(list_transform(extras, lambda e: e.value), ' '), ''), '(https?://github\.com/[A-Za-z0-9_.\-]+/[A-Za-z0-9_.\-]+/?)', 1, 'i'), '/+$', ''), '\.git$', ''), '^http://github\.com', 'https://github.com'), ''),
           list_filter(list_transform(resources, lambda r: NULLIF(regexp_replace(regexp_replace(regexp_replace(regexp_extract(coalesce(r.url, ''), '(https?://github\.com/[A-Za-z0-9_.\-]+/[A-Za-z0-9_.\-]+/?)', 1, 'i'), '/+$', ''), '\.git$', ''), '^http://github\.com', 'https://github.com'), '')), lambda x: x IS NOT NULL)[1]) AS github_url, ord
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY ord) AS rn FROM packages WHERE type = 'extension' AND private = false) WHERE rn = 1)) WHERE github_url IS NOT NULL GROUP BY github_url)),
d AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY url, tstamp ORDER BY landed_at DESC, forks_count DESC NULLS LAST, stars DESC NULLS LAST, release_date DESC NULLS LAST, latest_release DESC NULLS LAST) AS rn FROM repo_snapshots) WHERE rn = 1),
p AS (SELECT o.package_id, m.tstamp, m.landed_at, coalesce(TRY_CAST(TRY_CAST(CAST(forks_count AS VARCHAR) AS DOUBLE) AS BIGINT), 0) AS forks_count, coalesce(TRY_CAST(TRY_CAST(CAST(total_releases AS VARCHAR) AS DOUBLE) AS BIGINT), 0) AS total_releases, latest_release,
  CASE WHEN release_date = 'No releases' THEN NULL WHEN regexp_matches(release_date, '^\d{4}-\d{1,2}-\d{1,2}$') AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL THEN strftime(try_strptime(release_date, '%Y-%m-%d'), '%Y-%m-%d') ELSE release_date END AS release_date, coalesce(TRY_CAST(TRY_CAST(CAST(stars AS VARCHAR) AS DOUBLE) AS BIGINT), 0) AS stars, coalesce(TRY_CAST(TRY_CAST(CAST(open_issues AS VARCHAR) AS DOUBLE) AS BIGINT), 0) AS open_issues,
  coalesce(TRY_CAST(TRY_CAST(CAST(contributors_count AS VARCHAR) AS DOUBLE) AS BIGINT), 0) AS contributors_count, CASE WHEN coalesce(discussions, false) THEN 'TRUE' ELSE 'FALSE' END AS discussions
      FROM o JOIN d m ON m.url = o.github_url WHERE o.pname IS NOT NULL AND trim(o.pname) <> ''),
a AS (SELECT package_id,
  arg_max(forks_count, (tstamp, landed_at)) AS forks_count, arg_max(total_releases, (tstamp, landed_at)) AS total_releases,
  arg_max(latest_release, (tstamp, landed_at)) FILTER (WHERE latest_release IS NOT NULL) AS latest_release,
  arg_max(release_date, (tstamp, landed_at)) FILTER (WHERE release_date IS NOT NULL) AS release_date,
  arg_max(stars, (tstamp, landed_at)) AS stars, arg_max(open_issues, (tstamp, landed_at)) AS open_issues,
  arg_max(contributors_count, (tstamp, landed_at)) AS contributors_count, arg_max(discussions, (tstamp, landed_at)) AS discussions
  FROM p GROUP BY package_id),
c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY ord) AS rn FROM packages WHERE type = 'extension' AND private = false) WHERE rn = 1)
SELECT c.package_id, c.name, a.forks_count, a.total_releases, a.latest_release, a.release_date, a.stars, a.open_issues,
  a.contributors_count, a.discussions, a.package_id IS NOT NULL AS patched
FROM c LEFT JOIN a ON a.package_id = c.package_id
