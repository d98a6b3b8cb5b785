WITH s AS (SELECT ord, (CASE WHEN (url IS NULL OR NOT regexp_matches(url, '[^\s\p{Z}\x{85}]')) THEN '' ELSE regexp_replace((CASE WHEN starts_with(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END), '/+$', '') END) AS key FROM seed_urls),
p(endpoint, rank, scheme, path) AS (VALUES ('package_search', 0, 'https://', '/api/3/action/package_search?rows=0'), ('package_search', 1, 'http://', '/api/3/action/package_search?rows=0'), ('package_list', 0, 'https://', '/api/3/action/package_list'), ('package_list', 1, 'http://', '/api/3/action/package_list'), ('group_list', 0, 'https://', '/api/3/action/group_list'), ('group_list', 1, 'http://', '/api/3/action/group_list'), ('organization_list', 0, 'https://', '/api/3/action/organization_list'), ('organization_list', 1, 'http://', '/api/3/action/organization_list'), ('status_show', 0, 'https://', '/api/3/action/status_show'), ('status_show', 1, 'http://', '/api/3/action/status_show'), ('status', 0, NULL, '/api/3/action/status_show'), ('status', 1, NULL, '/api/action/status_show'), ('status', 2, NULL, '/api/2/util/status'), ('status', 3, NULL, '/api/util/status'), ('about', 0, NULL, '/about'), ('about', 1, NULL, '/about/about'), ('about', 2, NULL, '/about-us'), ('about', 3, NULL, '/pages/about'), ('about', 4, NULL, '/en/about'), ('about', 5, NULL, '/about.html'), ('about', 6, NULL, '/about/'), ('about', 7, NULL, '/info/about'), ('home', 0, NULL, '/'))
SELECT s.ord, s.key, p.endpoint, CAST(p.rank AS INTEGER) AS rank,
  CASE WHEN p.scheme IS NULL THEN s.key || p.path
       ELSE p.scheme || regexp_replace(s.key, '^[A-Za-z][A-Za-z0-9+.\-]*://', '') || p.path END AS url
FROM s CROSS JOIN p WHERE s.key <> ''
