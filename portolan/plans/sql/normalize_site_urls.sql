SELECT ord, (CASE WHEN (url IS NULL OR NOT regexp_matches(url, '[^\s\p{Z}\x{85}]')) OR regexp_extract((CASE WHEN starts_with(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END), '//([^/?#]*)', 1) = '' THEN NULL ELSE (CASE WHEN starts_with(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END) END) AS clean_url, (CASE WHEN (url IS NULL OR NOT regexp_matches(url, '[^\s\p{Z}\x{85}]')) THEN '' ELSE regexp_replace((CASE WHEN starts_with(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END), '/+$', '') END) AS normalized_url FROM seed_urls
