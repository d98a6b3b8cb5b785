WITH r AS (SELECT DISTINCT CASE WHEN contains(u, '/') THEN split_part(u, '/', -1) ELSE u END AS name
           FROM (SELECT regexp_replace(regexp_replace(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '[?#].*$', ''), '/+$', '') AS u FROM badge_requests WHERE NOT (url IS NULL OR NOT regexp_matches(url, '[^\s\p{Z}\x{85}]')))),
c AS (SELECT package_id, name, detailed_info FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY ord) AS rn FROM packages WHERE true) WHERE rn = 1) WHERE name IN (SELECT name FROM r)),
n AS (SELECT *, CASE WHEN coalesce(contains(detailed_info, '**AI-assisted summary**'), false) THEN detailed_info
                     WHEN (detailed_info IS NULL OR NOT regexp_matches(detailed_info, '[^\s\p{Z}\x{85}]')) THEN '**AI-assisted summary**'
                     ELSE '**AI-assisted summary**' || chr(10) || chr(10) || detailed_info END AS new_detailed_info FROM c)
SELECT package_id, name, new_detailed_info, new_detailed_info IS DISTINCT FROM detailed_info AS changed FROM n
