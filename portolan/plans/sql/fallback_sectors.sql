WITH s AS (SELECT ord, lower(regexp_extract(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1)) AS h FROM seed_urls), r AS (SELECT ord, 'country' AS rule, CASE WHEN regexp_matches(h, '\.eu$') THEN struct_pack(category := 'Government', confidence := least(65.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.uk$') THEN struct_pack(category := 'Government', confidence := least(60.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.ca$') THEN struct_pack(category := 'Government', confidence := least(60.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.au$') THEN struct_pack(category := 'Government', confidence := least(60.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.nz$') THEN struct_pack(category := 'Government', confidence := least(60.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.sg$') THEN struct_pack(category := 'Government', confidence := least(60.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.cn$') THEN struct_pack(category := 'Government', confidence := least(60.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.in$') THEN struct_pack(category := 'Government', confidence := least(55.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.za$') THEN struct_pack(category := 'Government', confidence := least(55.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.my$') THEN struct_pack(category := 'Government', confidence := least(55.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.jp$') THEN struct_pack(category := 'Government', confidence := least(50.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.kr$') THEN struct_pack(category := 'Government', confidence := least(50.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.fr$') THEN struct_pack(category := 'Government', confidence := least(50.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.es$') THEN struct_pack(category := 'Government', confidence := least(50.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.it$') THEN struct_pack(category := 'Government', confidence := least(50.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.nl$') THEN struct_pack(category := 'Government', confidence := least(50.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.be$') THEN struct_pack(category := 'Government', confidence := least(50.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.ch$') THEN struct_pack(category := 'Government', confidence := least(50.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.at$') THEN struct_pack(category := 'Government', confidence := least(50.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.de$') THEN struct_pack(category := 'Regional', confidence := least(45.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) END AS x FROM s UNION ALL SELECT ord, 'subdomain' AS rule, CASE WHEN len(string_split(h, '.')) > 2 THEN CASE WHEN contains(string_split(h, '.')[1], 'data') THEN struct_pack(category := 'Government', confidence := 65.0) WHEN contains(string_split(h, '.')[1], 'opendata') THEN struct_pack(category := 'Government', confidence := 70.0) WHEN contains(string_split(h, '.')[1], 'datos') THEN struct_pack(category := 'Government', confidence := 70.0) WHEN contains(string_split(h, '.')[1], 'research') THEN struct_pack(category := 'Research', confidence := 75.0) WHEN contains(string_split(h, '.')[1], 'science') THEN struct_pack(category := 'Research', confidence := 70.0) WHEN contains(string_split(h, '.')[1], 'health') THEN struct_pack(category := 'Healthcare', confidence := 70.0) WHEN contains(string_split(h, '.')[1], 'transport') THEN struct_pack(category := 'Transportation', confidence := 75.0) WHEN contains(string_split(h, '.')[1], 'environment') THEN struct_pack(category := 'Environmental', confidence := 75.0) WHEN contains(string_split(h, '.')[1], 'education') THEN struct_pack(category := 'Educational', confidence := 70.0) WHEN contains(string_split(h, '.')[1], 'portal') THEN struct_pack(category := 'Government', confidence := 60.0) WHEN contains(string_split(h, '.')[1], 'geo') THEN struct_pack(category := 'Regional', confidence := 65.0) WHEN contains(string_split(h, '.')[1], 'maps') THEN struct_pack(category := 'Regional', confidence := 65.0) WHEN contains(string_split(h, '.')[1], 'statistics') THEN struct_pack(category := 'Government', confidence := 65.0) WHEN contains(string_split(h, '.')[1], 'census') THEN struct_pack(category := 'Government', confidence := 70.0) END END AS x FROM s UNION ALL SELECT ord, 'portal' AS rule, CASE WHEN (contains(h, 'dataplatform') OR contains(h, 'dataportal') OR contains(h, 'openplatform')) AND (contains(h, 'gov') OR contains(h, 'public')) THEN struct_pack(category := 'Government', confidence := 65.0) WHEN (contains(h, 'dataplatform') OR contains(h, 'dataportal') OR contains(h, 'openplatform')) AND (contains(h, 'research') OR contains(h, 'science')) THEN struct_pack(category := 'Research', confidence := 65.0) WHEN (contains(h, 'dataplatform') OR contains(h, 'dataportal') OR contains(h, 'openplatform')) THEN struct_pack(category := 'Regional', confidence := 55.0) WHEN regexp_matches(h, '\d{2,}') THEN struct_pack(category := 'Regional', confidence := 50.0) END AS x FROM s UNION ALL SELECT ord, 'shape' AS rule, CASE WHEN len(string_split(h, '.')) = 2 AND (contains(h, 'data') OR contains(h, 'open')) THEN struct_pack(category := 'Government', confidence := 55.0) WHEN len(string_split(h, '.')) >= 4 AND (contains(h, 'univ') OR contains(h, 'edu') OR contains(h, 'acad')) THEN struct_pack(category := 'Educational', confidence := 60.0) WHEN len(string_split(h, '.')) >= 4 THEN struct_pack(category := 'Government', confidence := 50.0) WHEN regexp_matches(h, '[a-z]+-[a-z]+') THEN struct_pack(category := 'Regional', confidence := 55.0) END AS x FROM s UNION ALL SELECT ord, 'default' AS rule, CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees')) THEN struct_pack(category := 'Government', confidence := 45.0) WHEN ends_with(h, '.org') THEN struct_pack(category := 'Non-profit', confidence := 45.0) WHEN (ends_with(h, '.com') OR ends_with(h, '.io')) AND (contains(h, 'map') OR contains(h, 'geo') OR contains(h, 'city') OR contains(h, 'region') OR contains(h, 'local')) THEN struct_pack(category := 'Regional', confidence := 45.0) WHEN (ends_with(h, '.com') OR ends_with(h, '.io')) THEN struct_pack(category := 'Commercial', confidence := 40.0) ELSE struct_pack(category := 'Regional', confidence := 40.0) END AS x FROM s)
SELECT ord, rule, x.category AS category, x.confidence AS confidence FROM r WHERE x IS NOT NULL
