WITH r AS (SELECT dataset_url, regexp_replace(regexp_replace(dataset_url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '/+$', '') AS u FROM featured_requests),
s AS (SELECT *, list_filter(string_split(regexp_extract(u, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1), '/'), lambda s: s <> '') AS segs, regexp_extract(u, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1) AS path FROM r),
t AS (SELECT *, CASE WHEN len(segs) >= 2 THEN segs[len(segs) - 1] END AS typ FROM s),
k AS (SELECT *, (typ IN ('extension', 'site') AND dataset_url IS NOT NULL) AS ok FROM t)
SELECT dataset_url, CASE WHEN ok THEN typ END AS slug_type, CASE WHEN ok THEN segs[len(segs)] END AS slug_name,
  CASE WHEN contains(u, '/extension/') THEN split_part(u, '/extension/', -1) END AS after_extension,
  CASE WHEN contains(u, '/') THEN split_part(path, '/', -1) ELSE u END AS last_segment,
  CASE WHEN ok THEN NULL ELSE 'bad_url' END AS error
FROM k
