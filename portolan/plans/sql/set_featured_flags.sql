WITH r AS (SELECT dataset_url, upper(regexp_replace(is_featured, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS flag, regexp_replace(regexp_replace(dataset_url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '/+$', '') AS u FROM featured_requests),
s AS (SELECT *, list_filter(string_split(regexp_extract(u, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1), '/'), lambda s: s <> '') AS segs FROM r),
t AS (SELECT *, CASE WHEN len(segs) >= 2 AND segs[len(segs) - 1] IN ('extension', 'site') AND dataset_url IS NOT NULL THEN segs[len(segs) - 1] END AS typ,
             CASE WHEN len(segs) >= 2 THEN segs[len(segs)] END AS nm FROM s),
p AS (SELECT type, name, arg_min(package_id, ord) AS package_id, arg_min(is_featured, ord) AS old FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY ord) AS rn FROM packages WHERE true) WHERE rn = 1) GROUP BY type, name),
j AS (SELECT t.*, p.package_id, p.old,
  CASE WHEN flag IS NULL OR flag NOT IN ('TRUE', 'FALSE') THEN 'bad_flag' WHEN typ IS NULL THEN 'bad_url' WHEN p.package_id IS NULL THEN 'not_found' END AS error
  FROM t LEFT JOIN p ON p.type = t.typ AND p.name = t.nm)
SELECT dataset_url, package_id, old AS old_value, CASE WHEN error IS NULL THEN flag END AS new_value, error
FROM j
