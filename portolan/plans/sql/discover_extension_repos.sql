SELECT package_id, name, 'https://catalog.example.org/extension/' || name AS catalog_url,
  coalesce(NULLIF(regexp_replace(regexp_replace(regexp_replace(regexp_extract(coalesce(url, ''), '(https?://github\.com/[A-Za-z0-9_.\-]+/[A-Za-z0-9_.\-]+/?)', 1, 'i'), '/+$', ''), '\.git$', ''), '^http://github\.com', 'https://github.com'), ''), NULLIF(regexp_replace(regexp_replace(regexp_replace(regexp_extract(coalesce(notes, ''), '(https?://github\.com/[A-Za-z0-9_.\-]+/[A-Za-z0-9_.\-]+/?)', 1, 'i'), '/+$', ''), '\.git$', ''), '^http://github\.com', 'https://github.com'), ''), NULLIF(regexp_replace(regexp_replace(regexp_replace(regexp_extract(coalesce(array_to_string(list_transform(extras, lambda e: e.value), ' '), ''), '(https?://github\.com/[A-Za-z0-9_.\-]+/[A-Za-z0-9_.\-]+/?)', 1, 'i'), '/+$', ''), '\.git$', ''), '^http://github\.com', 'https://github.com'), ''),
           list_filter(list_transform(resources, lambda r: NULLIF(regexp_replace(regexp_replace(regexp_replace(regexp_extract(coalesce(r.url, ''), '(https?://github\.com/[A-Za-z0-9_.\-]+/[A-Za-z0-9_.\-]+/?)', 1, 'i'), '/+$', ''), '\.git$', ''), '^http://github\.com', 'https://github.com'), '')), lambda x: x IS NOT NULL)[1]) AS github_url, ord
FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY ord) AS rn FROM packages WHERE type = 'extension' AND private = false) WHERE rn = 1)
