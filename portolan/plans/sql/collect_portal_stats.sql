WITH s AS (SELECT package_id, name, url, ord FROM (
SELECT package_id, name, ord, coalesce(
  (CASE WHEN (url IS NULL OR NOT regexp_matches(url, '[^\s\p{Z}\x{85}]')) OR regexp_extract((CASE WHEN starts_with(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END), '//([^/?#]*)', 1) = '' THEN NULL ELSE (CASE WHEN starts_with(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END) END),
  list_filter(list_transform(resources, lambda r: (CASE WHEN (r.url IS NULL OR NOT regexp_matches(r.url, '[^\s\p{Z}\x{85}]')) OR regexp_extract((CASE WHEN starts_with(regexp_replace(r.url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(r.url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(r.url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(r.url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END), '//([^/?#]*)', 1) = '' THEN NULL ELSE (CASE WHEN starts_with(regexp_replace(r.url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(r.url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(r.url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(r.url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END) END)), lambda c: c IS NOT NULL AND NOT (contains(lower(c), '.csv') OR contains(lower(c), '.json') OR contains(lower(c), '.xml') OR contains(lower(c), '.pdf') OR contains(lower(c), '.zip') OR contains(lower(c), '.xlsx')))[1],
  list_filter(list_transform(extras, lambda e: CASE WHEN lower(e.key) IN ('website', 'homepage', 'site_url', 'portal_url') THEN (CASE WHEN (e.value IS NULL OR NOT regexp_matches(e.value, '[^\s\p{Z}\x{85}]')) OR regexp_extract((CASE WHEN starts_with(regexp_replace(e.value, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(e.value, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(e.value, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(e.value, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END), '//([^/?#]*)', 1) = '' THEN NULL ELSE (CASE WHEN starts_with(regexp_replace(e.value, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(e.value, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(e.value, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(e.value, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END) END) END), lambda c: c IS NOT NULL)[1],
  list_filter(list_transform(regexp_extract_all(coalesce(notes, ''), '(https?://[^\s<>"{}|\\^`\[\]]+[^\s<>"{}|\\^`\[\].,;!?])', 1, 'i'), lambda u: (CASE WHEN (u IS NULL OR NOT regexp_matches(u, '[^\s\p{Z}\x{85}]')) OR regexp_extract((CASE WHEN starts_with(regexp_replace(u, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(u, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(u, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(u, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END), '//([^/?#]*)', 1) = '' THEN NULL ELSE (CASE WHEN starts_with(regexp_replace(u, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(u, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(u, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(u, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END) END)), lambda c: c IS NOT NULL AND NOT (contains(lower(c), '.csv') OR contains(lower(c), '.json') OR contains(lower(c), '.xml') OR contains(lower(c), '.pdf') OR contains(lower(c), '.zip') OR contains(lower(c), '.xlsx')))[1]
) AS url FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY ord) AS rn FROM packages WHERE type = 'site' AND private = false) WHERE rn = 1)) WHERE url IS NOT NULL),
k AS (SELECT *, (CASE WHEN (url IS NULL OR NOT regexp_matches(url, '[^\s\p{Z}\x{85}]')) THEN '' ELSE regexp_replace((CASE WHEN starts_with(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END), '/+$', '') END) AS key FROM s),
a AS (SELECT * FROM responses WHERE endpoint IN ('package_search', 'group_list', 'organization_list', 'status_show')
      AND fetched_at >= TIMESTAMP '2025-12-28 00:00:00' AND fetched_at < TIMESTAMP '2025-12-28 00:00:00' + INTERVAL 1 DAY
      AND status = 200 AND json_valid(body)),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key, endpoint ORDER BY rank, attempt, fetched_at, body) AS rn FROM a) WHERE rn = 1 AND TRY_CAST(try(json_extract_string(body, '$.success')) AS BOOLEAN) = true),
w AS (SELECT key, max(CASE WHEN endpoint = 'package_search' THEN body END) AS bs, max(CASE WHEN endpoint = 'group_list' THEN body END) AS bg,
        max(CASE WHEN endpoint = 'organization_list' THEN body END) AS bo, max(CASE WHEN endpoint = 'status_show' THEN body END) AS bt FROM f GROUP BY key)
SELECT DATE '2025-12-28' AS tstamp, k.name, k.url,
  CAST(coalesce(TRY_CAST(try(json_extract_string(bs, '$.result.count')) AS BIGINT), 0) AS BIGINT) AS num_datasets,
  CAST(coalesce((CASE WHEN try(json_type(bg, '$.result')) = 'ARRAY' THEN json_array_length(bg, '$.result') END), 0) AS BIGINT) AS num_groups,
  CAST(coalesce((CASE WHEN try(json_type(bo, '$.result')) = 'ARRAY' THEN json_array_length(bo, '$.result') END), 0) AS BIGINT) AS num_organizations,
  try(json_extract_string(bt, '$.result.ckan_version')) AS ckan_version,
  coalesce(CASE WHEN try(json_type(bt, '$.result.extensions')) = 'ARRAY' THEN TRY_CAST(json_extract(bt, '$.result.extensions') AS VARCHAR[]) END, CAST([] AS VARCHAR[])) AS extensions,
  coalesce(bs IS NOT NULL OR bg IS NOT NULL OR bo IS NOT NULL OR bt IS NOT NULL, false) AS reachable
FROM k LEFT JOIN w ON w.key = k.key
