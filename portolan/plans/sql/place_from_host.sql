WITH s AS (SELECT ord, regexp_replace(lower(regexp_extract(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1)), '^www\.', '') AS h FROM seed_urls),
m AS (SELECT ord, h, regexp_extract(h, '([a-z]+)(tx|ca|ny|fl|il|pa)\.gov', 1) AS city, regexp_extract(h, '([a-z]+)(tx|ca|ny|fl|il|pa)\.gov', 2) AS st FROM s)
SELECT ord, CASE WHEN h = '' THEN NULL WHEN city <> '' THEN upper(left(city, 1)) || substr(city, 2) || ', ' || CASE WHEN st = 'tx' THEN 'Texas' WHEN st = 'ca' THEN 'California' WHEN st = 'ny' THEN 'New York' WHEN st = 'fl' THEN 'Florida' WHEN st = 'il' THEN 'Illinois' WHEN st = 'pa' THEN 'Pennsylvania' END ELSE CASE WHEN contains(h, 'london') THEN 'London' WHEN contains(h, 'paris') THEN 'Paris' WHEN contains(h, 'berlin') THEN 'Berlin' WHEN contains(h, 'tokyo') THEN 'Tokyo' WHEN contains(h, 'newyork') THEN 'Newyork' WHEN contains(h, 'madrid') THEN 'Madrid' WHEN contains(h, 'rome') THEN 'Rome' WHEN contains(h, 'amsterdam') THEN 'Amsterdam' WHEN contains(h, 'dublin') THEN 'Dublin' WHEN contains(h, 'chicago') THEN 'Chicago' WHEN contains(h, 'boston') THEN 'Boston' WHEN contains(h, 'sydney') THEN 'Sydney' END END AS place FROM m
