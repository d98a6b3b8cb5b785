SELECT DISTINCT location, (CASE WHEN (location IS NULL OR NOT regexp_matches(location, '[^\s\p{Z}\x{85}]')) THEN true ELSE (lower(regexp_replace(location, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) IN ('europe', 'north america', 'latin america & caribbean', 'asia-pacific', 'sub-saharan africa', 'north africa & middle east', 'central asia', 'global / uncertain', 'africa', 'antarctica', 'asia', 'south america', 'oceania', 'australia', 'latin america', 'global', 'uncertain', 'worldwide', 'international', 'multinational', 'regional') OR contains(lower(regexp_replace(location, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'continent') OR contains(lower(regexp_replace(location, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'region') OR contains(lower(regexp_replace(location, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'global') OR contains(lower(regexp_replace(location, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'worldwide') OR contains(lower(regexp_replace(location, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'international')) END) AS is_broad FROM (WITH s AS (SELECT ord, url, (CASE WHEN (url IS NULL OR NOT regexp_matches(url, '[^\s\p{Z}\x{85}]')) THEN '' ELSE regexp_replace((CASE WHEN starts_with(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END), '/+$', '') END) AS key FROM seed_urls),
a AS (SELECT key, attempt, fetched_at, body, coalesce(location, '') AS location, (CASE WHEN (raw_region IS NULL OR NOT regexp_matches(raw_region, '[^\s\p{Z}\x{85}]')) THEN 'Global / Uncertain' WHEN regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') IN ('Europe', 'North America', 'Latin America & Caribbean', 'Asia-Pacific', 'Sub-Saharan Africa', 'North Africa & Middle East', 'Central Asia', 'Global / Uncertain') THEN regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'latin america') THEN 'Latin America & Caribbean' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'south america') THEN 'Latin America & Caribbean' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'central america') THEN 'Latin America & Caribbean' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'caribbean') THEN 'Latin America & Caribbean' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'sub-saharan africa') THEN 'Sub-Saharan Africa' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'southern africa') THEN 'Sub-Saharan Africa' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'central africa') THEN 'Sub-Saharan Africa' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'east africa') THEN 'Sub-Saharan Africa' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'west africa') THEN 'Sub-Saharan Africa' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'europe') THEN 'Europe' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'western europe') THEN 'Europe' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'eastern europe') THEN 'Europe' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'northern europe') THEN 'Europe' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'southern europe') THEN 'Europe' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'eu') THEN 'Europe' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'asia-pacific') THEN 'Asia-Pacific' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'asia pacific') THEN 'Asia-Pacific' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'east asia') THEN 'Asia-Pacific' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'southeast asia') THEN 'Asia-Pacific' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'south asia') THEN 'Asia-Pacific' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'oceania') THEN 'Asia-Pacific' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'pacific') THEN 'Asia-Pacific' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'australasia') THEN 'Asia-Pacific' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'north africa') THEN 'North Africa & Middle East' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'middle east') THEN 'North Africa & Middle East' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'mena') THEN 'North Africa & Middle East' WHEN contains(lower(regexp_replace(raw_region, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')), 'central asia') THEN 'Central Asia' ELSE 'Global / Uncertain' END) AS region,
        coalesce(place, '') AS place, coalesce(country, '') AS country FROM (SELECT key, attempt, fetched_at, body, c,
    (CASE WHEN (regexp_matches(coalesce(c, ''), '^\s*\{') AND coalesce(try(json_exists(c, '$.location')), false)) THEN try(json_extract_string(c, '$.location')) WHEN contains(c, 'LOCATION:') THEN regexp_replace(regexp_extract(c, 'LOCATION:[ \t]*([^\r\n]*)', 1), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END) AS location, (CASE WHEN (regexp_matches(coalesce(c, ''), '^\s*\{') AND coalesce(try(json_exists(c, '$.location')), false)) THEN try(json_extract_string(c, '$.region')) WHEN contains(c, 'REGION:') THEN regexp_replace(regexp_extract(c, 'REGION:[ \t]*([^\r\n]*)', 1), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END) AS raw_region,
    (CASE WHEN (regexp_matches(coalesce(c, ''), '^\s*\{') AND coalesce(try(json_exists(c, '$.location')), false)) THEN try(json_extract_string(c, '$.place')) WHEN contains(c, 'PLACE:') THEN regexp_replace(regexp_extract(c, 'PLACE:[ \t]*([^\r\n]*)', 1), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END) AS place, (CASE WHEN (regexp_matches(coalesce(c, ''), '^\s*\{') AND coalesce(try(json_exists(c, '$.location')), false)) THEN try(json_extract_string(c, '$.country')) WHEN contains(c, 'COUNTRY:') THEN regexp_replace(regexp_extract(c, 'COUNTRY:[ \t]*([^\r\n]*)', 1), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END) AS country
  FROM (SELECT *, replace(try(json_extract_string(body, '$.choices[0].message.content')), chr(0), '') AS c FROM responses WHERE endpoint = 'location_model' AND status = 200)) WHERE true),
u AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY attempt, fetched_at, body) AS rn FROM a
      WHERE NOT (country IS NULL OR NOT regexp_matches(country, '[^\s\p{Z}\x{85}]')) OR NOT (place IS NULL OR NOT regexp_matches(place, '[^\s\p{Z}\x{85}]'))),
c AS (SELECT * FROM u WHERE rn = 1)
SELECT s.ord, s.url,
  CASE WHEN s.key <> '' AND c.key IS NOT NULL THEN c.location ELSE '' END AS location,
  CASE WHEN s.key <> '' AND c.key IS NOT NULL THEN c.region ELSE 'Global / Uncertain' END AS region,
  CASE WHEN s.key <> '' AND c.key IS NOT NULL THEN c.place ELSE '' END AS place,
  CASE WHEN s.key <> '' AND c.key IS NOT NULL THEN c.country ELSE '' END AS country,
  CASE WHEN s.key <> '' AND c.key IS NOT NULL THEN NULL WHEN s.key = '' THEN 'No data available'
       ELSE 'no answer named a country or place' END AS error
FROM s LEFT JOIN c ON c.key = s.key)
