WITH r AS (SELECT DISTINCT (CASE WHEN len(string_split(regexp_replace(regexp_replace(github_url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '/+$', ''), '/')) >= 2 THEN array_to_string(string_split(regexp_replace(regexp_replace(github_url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '/+$', ''), '/')[-2:], '/') ELSE regexp_replace(regexp_replace(github_url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '/+$', '') END) AS repo_key FROM (SELECT package_id, name, 'https://catalog.example.org/extension/' || name AS catalog_url,
  coalesce(NULLIF(regexp_replace(regexp_replace(regexp_replace(regexp_extract(coalesce(url, ''), '(https?://github\.com/[A-Za-z0-9_.\-]+/[A-Za-z0-9_.\-]+/?)', 1, 'i'), '/+$', ''), '\.git$', ''), '^http://github\.com', 'https://github.com'), ''), NULLIF(regexp_replace(regexp_replace(regexp_replace(regexp_extract(coalesce(notes, ''), '(https?://github\.com/[A-Za-z0-9_.\-]+/[A-Za-z0-9_.\-]+/?)', 1, 'i'), '/+$', ''), '\.git$', ''), '^http://github\.com', 'https://github.com'), ''), NULLIF(regexp_replace(regexp_replace(regexp_replace(regexp_extract(coalesce(array_to_string(list_transform(extras, lambda e: e.value), ' '), ''), '(https?://github\.com/[A-Za-z0-9_.\-]+/[A-Za-z0-9_.\-]+/?)', 1, 'i'), '/+$', ''), '\.git$', ''), '^http://github\.com', 'https://github.com'), ''),
           list_filter(list_transform(resources, lambda r: NULLIF(regexp_replace(regexp_replace(regexp_replace(regexp_extract(coalesce(r.url, ''), '(https?://github\.com/[A-Za-z0-9_.\-]+/[A-Za-z0-9_.\-]+/?)', 1, 'i'), '/+$', ''), '\.git$', ''), '^http://github\.com', 'https://github.com'), '')), lambda x: x IS NOT NULL)[1]) AS github_url, ord
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY ord) AS rn FROM packages WHERE type = 'extension' AND private = false) WHERE rn = 1)) WHERE github_url IS NOT NULL),
a AS (SELECT * FROM responses WHERE endpoint IN ('repo', 'releases', 'contributors')
      AND fetched_at >= TIMESTAMP '2025-12-28 00:00:00' AND fetched_at < TIMESTAMP '2025-12-28 00:00:00' + INTERVAL 1 DAY
      AND status = 200 AND (regexp_matches(coalesce(body, ''), '^\s*\{') AND json_valid(body))),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key, endpoint ORDER BY fetched_at DESC, body DESC) AS rn FROM a) WHERE rn = 1),
w AS (SELECT key, max(CASE WHEN endpoint = 'repo' THEN body END) AS br, max(CASE WHEN endpoint = 'releases' THEN body END) AS bl,
        max(CASE WHEN endpoint = 'contributors' THEN body END) AS bc FROM l GROUP BY key),
j AS (SELECT r.repo_key, w.* FROM r JOIN w ON w.key = r.repo_key WHERE br IS NOT NULL AND bl IS NOT NULL),
x AS (SELECT *, try(json_extract(bl, '$.items[0]')) AS first_rel FROM j)
SELECT DATE '2025-12-28' AS tstamp, repo_key, try(json_extract_string(br, '$.full_name')) AS repository_name, try(json_extract_string(br, '$.html_url')) AS url,
  TRY_CAST(try(json_extract_string(br, '$.forks_count')) AS BIGINT) AS forks_count,
  CAST(coalesce(TRY_CAST(try(json_extract_string(bl, '$.total_count')) AS BIGINT), (CASE WHEN try(json_type(bl, '$.items')) = 'ARRAY' THEN json_array_length(bl, '$.items') END)) AS BIGINT) AS total_releases,
  CASE WHEN first_rel IS NOT NULL THEN try(json_extract_string(bl, '$.items[0].tag_name')) ELSE 'No releases' END AS latest_release,
  CASE WHEN first_rel IS NOT NULL THEN strftime(try_strptime(try(json_extract_string(bl, '$.items[0].created_at')), '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%d') ELSE 'No releases' END AS release_date,
  TRY_CAST(try(json_extract_string(br, '$.stargazers_count')) AS BIGINT) AS stars, TRY_CAST(try(json_extract_string(br, '$.open_issues_count')) AS BIGINT) AS open_issues,
  CAST(coalesce(TRY_CAST(try(json_extract_string(bc, '$.total_count')) AS BIGINT), (CASE WHEN try(json_type(bc, '$.items')) = 'ARRAY' THEN json_array_length(bc, '$.items') END), 0) AS BIGINT) AS contributors_count,
  coalesce(TRY_CAST(try(json_extract_string(br, '$.has_discussions')) AS BOOLEAN), false) AS discussions
FROM x
