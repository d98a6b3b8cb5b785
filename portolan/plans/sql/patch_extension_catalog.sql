WITH o AS (SELECT *, CASE WHEN contains(catalog_url, '/extension/') THEN split_part(catalog_url, '/extension/', -1) END AS pname FROM (SELECT github_url, arg_max(package_id, ord) AS package_id, arg_max(catalog_url, ord) AS catalog_url
  FROM (SELECT package_id, name, 'https://catalog.example.org/extension/' || name AS catalog_url,
  coalesce(NULLIF(regexp_replace(regexp_replace(regexp_replace(regexp_extract(coalesce(url, ''), '(https?://github\.com/[A-Za-z0-9_.\-]+/[A-Za-z0-9_.\-]+/?)', 1, 'i'), '/+$', ''), '\.git$', ''), '^http://github\.com', 'https://github.com'), ''), NULLIF(regexp_replace(regexp_replace(regexp_replace(regexp_extract(coalesce(notes, ''), '(https?://github\.com/[A-Za-z0-9_.\-]+/[A-Za-z0-9_.\-]+/?)', 1, 'i'), '/+$', ''), '\.git$', ''), '^http://github\.com', 'https://github.com'), ''), NULLIF(regexp_replace(regexp_replace(regexp_replace(regexp_extract(coalesce(array_to_string(list_transform(extras, lambda e: e.value), ' '), ''), '(https?://github\.com/[A-Za-z0-9_.\-]+/[A-Za-z0-9_.\-]+/?)', 1, 'i'), '/+$', ''), '\.git$', ''), '^http://github\.com', 'https://github.com'), ''),
           list_filter(list_transform(resources, lambda r: NULLIF(regexp_replace(regexp_replace(regexp_replace(regexp_extract(coalesce(r.url, ''), '(https?://github\.com/[A-Za-z0-9_.\-]+/[A-Za-z0-9_.\-]+/?)', 1, 'i'), '/+$', ''), '\.git$', ''), '^http://github\.com', 'https://github.com'), '')), lambda x: x IS NOT NULL)[1]) AS github_url, ord
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY ord) AS rn FROM packages WHERE type = 'extension' AND private = false) WHERE rn = 1)) WHERE github_url IS NOT NULL GROUP BY github_url)),
m AS (SELECT url, coalesce(TRY_CAST(TRY_CAST(CAST(forks_count AS VARCHAR) AS DOUBLE) AS BIGINT), 0) AS forks_count, coalesce(TRY_CAST(TRY_CAST(CAST(total_releases AS VARCHAR) AS DOUBLE) AS BIGINT), 0) AS total_releases, latest_release,
  CASE WHEN release_date = 'No releases' THEN NULL WHEN regexp_matches(release_date, '^\d{4}-\d{1,2}-\d{1,2}$') AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL THEN strftime(try_strptime(release_date, '%Y-%m-%d'), '%Y-%m-%d') ELSE release_date END AS release_date, coalesce(TRY_CAST(TRY_CAST(CAST(stars AS VARCHAR) AS DOUBLE) AS BIGINT), 0) AS stars, coalesce(TRY_CAST(TRY_CAST(CAST(open_issues AS VARCHAR) AS DOUBLE) AS BIGINT), 0) AS open_issues,
  coalesce(TRY_CAST(TRY_CAST(CAST(contributors_count AS VARCHAR) AS DOUBLE) AS BIGINT), 0) AS contributors_count, CASE WHEN coalesce(discussions, false) THEN 'TRUE' ELSE 'FALSE' END AS discussions, landed_at, tstamp FROM repo_snapshots WHERE tstamp = DATE '2025-12-28'),
l AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY landed_at DESC, tstamp DESC) AS rn FROM m) WHERE rn = 1)
SELECT o.package_id, o.pname AS name, o.github_url, l.forks_count, l.total_releases, l.latest_release, l.release_date, l.stars,
  l.open_issues, l.contributors_count, l.discussions
FROM o JOIN l ON l.url = o.github_url WHERE o.pname IS NOT NULL AND NOT (o.pname IS NULL OR NOT regexp_matches(o.pname, '[^\s\p{Z}\x{85}]'))
