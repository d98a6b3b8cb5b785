WITH c AS (SELECT package_id, list_filter(string_split(CASE WHEN regexp_matches(regexp_replace(url, '/+$', ''), '^[A-Za-z][A-Za-z0-9+.\-]*://') THEN regexp_extract(regexp_replace(url, '/+$', ''), '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1) ELSE regexp_extract(regexp_replace(url, '/+$', ''), '^([^?#]*)', 1) END, '/'), lambda s: s <> '') AS segs FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY ord) AS rn FROM packages WHERE type = 'extension' AND private = false) WHERE rn = 1) WHERE contains(url, 'github.com')),
b(rank, branch) AS (VALUES (0, 'main'), (1, 'master'))
SELECT package_id, CAST(b.rank AS INTEGER) AS rank, 'https://raw.githubusercontent.com/' || segs[1] || '/' || segs[2] || '/' || b.branch || '/catalog_manifest.yaml' AS url
FROM c CROSS JOIN b WHERE len(segs) >= 2
