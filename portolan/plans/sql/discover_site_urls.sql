SELECT package_id, name, url, ord FROM (
SELECT package_id, name, ord, coalesce(
  (CASE WHEN (url IS NULL OR NOT regexp_matches(url, '[^\s\p{Z}\x{85}]')) OR regexp_extract((CASE WHEN starts_with(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END), '//([^/?#]*)', 1) = '' THEN NULL ELSE (CASE WHEN starts_with(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END) END),
  list_filter(list_transform(resources, lambda r: (CASE WHEN (r.url IS NULL OR NOT regexp_matches(r.url, '[^\s\p{Z}\x{85}]')) OR regexp_extract((CASE WHEN starts_with(regexp_replace(r.url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(r.url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(r.url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(r.url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END), '//([^/?#]*)', 1) = '' THEN NULL ELSE (CASE WHEN starts_with(regexp_replace(r.url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(r.url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(r.url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(r.url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END) END)), lambda c: c IS NOT NULL AND NOT (contains(lower(c), '.csv') OR contains(lower(c), '.json') OR contains(lower(c), '.xml') OR contains(lower(c), '.pdf') OR contains(lower(c), '.zip') OR contains(lower(c), '.xlsx')))[1],
  list_filter(list_transform(extras, lambda e: CASE WHEN lower(e.key) IN ('website', 'homepage', 'site_url', 'portal_url') THEN (CASE WHEN (e.value IS NULL OR NOT regexp_matches(e.value, '[^\s\p{Z}\x{85}]')) OR regexp_extract((CASE WHEN starts_with(regexp_replace(e.value, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(e.value, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(e.value, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(e.value, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END), '//([^/?#]*)', 1) = '' THEN NULL ELSE (CASE WHEN starts_with(regexp_replace(e.value, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(e.value, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(e.value, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(e.value, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END) END) END), lambda c: c IS NOT NULL)[1],
  list_filter(list_transform(regexp_extract_all(coalesce(notes, ''), '(https?://[^\s<>"{}|\\^`\[\]]+[^\s<>"{}|\\^`\[\].,;!?])', 1, 'i'), lambda u: (CASE WHEN (u IS NULL OR NOT regexp_matches(u, '[^\s\p{Z}\x{85}]')) OR regexp_extract((CASE WHEN starts_with(regexp_replace(u, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(u, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(u, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(u, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END), '//([^/?#]*)', 1) = '' THEN NULL ELSE (CASE WHEN starts_with(regexp_replace(u, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(u, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(u, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(u, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END) END)), lambda c: c IS NOT NULL AND NOT (contains(lower(c), '.csv') OR contains(lower(c), '.json') OR contains(lower(c), '.xml') OR contains(lower(c), '.pdf') OR contains(lower(c), '.zip') OR contains(lower(c), '.xlsx')))[1]
) AS url FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY ord) AS rn FROM packages WHERE type = 'site' AND private = false) WHERE rn = 1)) WHERE url IS NOT NULL
