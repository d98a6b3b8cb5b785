WITH done AS (SELECT DISTINCT regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS u FROM seed_urls WHERE ord < 40 AND NOT (url IS NULL OR NOT regexp_matches(url, '[^\s\p{Z}\x{85}]'))),
rest AS (SELECT ord, url, regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS u FROM seed_urls WHERE ord >= 40)
SELECT ord, url FROM (SELECT ord, url, row_number() OVER (PARTITION BY u ORDER BY ord) AS rn FROM rest WHERE NOT (url IS NULL OR NOT regexp_matches(url, '[^\s\p{Z}\x{85}]')) AND u NOT IN (SELECT u FROM done)) WHERE rn = 1
UNION ALL SELECT ord, url FROM rest WHERE (url IS NULL OR NOT regexp_matches(url, '[^\s\p{Z}\x{85}]'))
