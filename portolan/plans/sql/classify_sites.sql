WITH sc AS (SELECT ord, url, h, CASE WHEN regexp_matches(h, '\.gov$') THEN greatest(((CAST(regexp_matches(h, '\.gov(\.|$)') AS INTEGER) + CAST(regexp_matches(h, '\.gob(\.|$)') AS INTEGER) + CAST(regexp_matches(h, '\.govt(\.|$)') AS INTEGER) + CAST(regexp_matches(h, '\.go\.[a-z]{2}') AS INTEGER) + CAST(regexp_matches(h, '\.gc\.') AS INTEGER) + CAST(regexp_matches(h, '\.mil(\.|$)') AS INTEGER) + CAST(regexp_matches(h, 'government') AS INTEGER) + CAST(regexp_matches(h, 'federal') AS INTEGER) + CAST(regexp_matches(h, 'state\.') AS INTEGER) + CAST(regexp_matches(h, 'city\.') AS INTEGER) + CAST(regexp_matches(h, 'ministry') AS INTEGER) + CAST(regexp_matches(h, 'municipal') AS INTEGER) + CAST(regexp_matches(h, 'council') AS INTEGER) + CAST(regexp_matches(h, 'administration') AS INTEGER) + CAST(regexp_matches(h, 'public\-data') AS INTEGER) + CAST(regexp_matches(h, 'opendata\.government') AS INTEGER) + CAST(regexp_matches(h, 'data\.gov') AS INTEGER) + CAST(regexp_matches(h, 'datos\.gob') AS INTEGER) + CAST(regexp_matches(h, 'donnees\.gouv') AS INTEGER) + CAST(regexp_matches(h, 'dati\.gov') AS INTEGER) + CAST(regexp_matches(h, '\.admin\.') AS INTEGER) + CAST(regexp_matches(h, '\.public\.') AS INTEGER) + CAST(regexp_matches(h, '\.ciudad\.') AS INTEGER) + CAST(regexp_matches(h, 'prefecture') AS INTEGER) + CAST(regexp_matches(h, 'region\.') AS INTEGER) + CAST(regexp_matches(h, 'departement\.') AS INTEGER) + CAST(regexp_matches(h, 'provincia\.') AS INTEGER) + CAST(regexp_matches(h, 'comune\.') AS INTEGER) + CAST(regexp_matches(h, 'canton\.') AS INTEGER)) / 29.0 * 100.0), 90.0) ELSE ((CAST(regexp_matches(h, '\.gov(\.|$)') AS INTEGER) + CAST(regexp_matches(h, '\.gob(\.|$)') AS INTEGER) + CAST(regexp_matches(h, '\.govt(\.|$)') AS INTEGER) + CAST(regexp_matches(h, '\.go\.[a-z]{2}') AS INTEGER) + CAST(regexp_matches(h, '\.gc\.') AS INTEGER) + CAST(regexp_matches(h, '\.mil(\.|$)') AS INTEGER) + CAST(regexp_matches(h, 'government') AS INTEGER) + CAST(regexp_matches(h, 'federal') AS INTEGER) + CAST(regexp_matches(h, 'state\.') AS INTEGER) + CAST(regexp_matches(h, 'city\.') AS INTEGER) + CAST(regexp_matches(h, 'ministry') AS INTEGER) + CAST(regexp_matches(h, 'municipal') AS INTEGER) + CAST(regexp_matches(h, 'council') AS INTEGER) + CAST(regexp_matches(h, 'administration') AS INTEGER) + CAST(regexp_matches(h, 'public\-data') AS INTEGER) + CAST(regexp_matches(h, 'opendata\.government') AS INTEGER) + CAST(regexp_matches(h, 'data\.gov') AS INTEGER) + CAST(regexp_matches(h, 'datos\.gob') AS INTEGER) + CAST(regexp_matches(h, 'donnees\.gouv') AS INTEGER) + CAST(regexp_matches(h, 'dati\.gov') AS INTEGER) + CAST(regexp_matches(h, '\.admin\.') AS INTEGER) + CAST(regexp_matches(h, '\.public\.') AS INTEGER) + CAST(regexp_matches(h, '\.ciudad\.') AS INTEGER) + CAST(regexp_matches(h, 'prefecture') AS INTEGER) + CAST(regexp_matches(h, 'region\.') AS INTEGER) + CAST(regexp_matches(h, 'departement\.') AS INTEGER) + CAST(regexp_matches(h, 'provincia\.') AS INTEGER) + CAST(regexp_matches(h, 'comune\.') AS INTEGER) + CAST(regexp_matches(h, 'canton\.') AS INTEGER)) / 29.0 * 100.0) END AS s1, CASE WHEN regexp_matches(h, '\.edu$') THEN greatest(((CAST(regexp_matches(h, '\.edu(\.|$)') AS INTEGER) + CAST(regexp_matches(h, '\.ac\.[a-z]{2}') AS INTEGER) + CAST(regexp_matches(h, '\.edu\.[a-z]{2}') AS INTEGER) + CAST(regexp_matches(h, 'university') AS INTEGER) + CAST(regexp_matches(h, 'universit') AS INTEGER) + CAST(regexp_matches(h, 'universidad') AS INTEGER) + CAST(regexp_matches(h, 'college') AS INTEGER) + CAST(regexp_matches(h, 'school') AS INTEGER) + CAST(regexp_matches(h, 'academy') AS INTEGER) + CAST(regexp_matches(h, 'academia') AS INTEGER) + CAST(regexp_matches(h, 'institute') AS INTEGER) + CAST(regexp_matches(h, 'education') AS INTEGER) + CAST(regexp_matches(h, 'educational') AS INTEGER) + CAST(regexp_matches(h, 'campus') AS INTEGER) + CAST(regexp_matches(h, 'faculty') AS INTEGER) + CAST(regexp_matches(h, 'department') AS INTEGER) + CAST(regexp_matches(h, 'hochschule') AS INTEGER) + CAST(regexp_matches(h, 'universiteit') AS INTEGER) + CAST(regexp_matches(h, 'universite') AS INTEGER) + CAST(regexp_matches(h, 'politecnico') AS INTEGER) + CAST(regexp_matches(h, 'politechnic') AS INTEGER)) / 21.0 * 100.0), 90.0) ELSE ((CAST(regexp_matches(h, '\.edu(\.|$)') AS INTEGER) + CAST(regexp_matches(h, '\.ac\.[a-z]{2}') AS INTEGER) + CAST(regexp_matches(h, '\.edu\.[a-z]{2}') AS INTEGER) + CAST(regexp_matches(h, 'university') AS INTEGER) + CAST(regexp_matches(h, 'universit') AS INTEGER) + CAST(regexp_matches(h, 'universidad') AS INTEGER) + CAST(regexp_matches(h, 'college') AS INTEGER) + CAST(regexp_matches(h, 'school') AS INTEGER) + CAST(regexp_matches(h, 'academy') AS INTEGER) + CAST(regexp_matches(h, 'academia') AS INTEGER) + CAST(regexp_matches(h, 'institute') AS INTEGER) + CAST(regexp_matches(h, 'education') AS INTEGER) + CAST(regexp_matches(h, 'educational') AS INTEGER) + CAST(regexp_matches(h, 'campus') AS INTEGER) + CAST(regexp_matches(h, 'faculty') AS INTEGER) + CAST(regexp_matches(h, 'department') AS INTEGER) + CAST(regexp_matches(h, 'hochschule') AS INTEGER) + CAST(regexp_matches(h, 'universiteit') AS INTEGER) + CAST(regexp_matches(h, 'universite') AS INTEGER) + CAST(regexp_matches(h, 'politecnico') AS INTEGER) + CAST(regexp_matches(h, 'politechnic') AS INTEGER)) / 21.0 * 100.0) END AS s2, ((CAST(regexp_matches(h, 'research') AS INTEGER) + CAST(regexp_matches(h, 'science') AS INTEGER) + CAST(regexp_matches(h, 'scientific') AS INTEGER) + CAST(regexp_matches(h, 'ciencia') AS INTEGER) + CAST(regexp_matches(h, 'laboratory') AS INTEGER) + CAST(regexp_matches(h, 'laboratorio') AS INTEGER) + CAST(regexp_matches(h, 'labo') AS INTEGER) + CAST(regexp_matches(h, 'innovation') AS INTEGER) + CAST(regexp_matches(h, 'technology') AS INTEGER) + CAST(regexp_matches(h, 'tech\.') AS INTEGER) + CAST(regexp_matches(h, 'experiment') AS INTEGER) + CAST(regexp_matches(h, 'discovery') AS INTEGER) + CAST(regexp_matches(h, 'institut') AS INTEGER) + CAST(regexp_matches(h, 'observatory') AS INTEGER) + CAST(regexp_matches(h, 'center\-for') AS INTEGER) + CAST(regexp_matches(h, 'centre\-for') AS INTEGER) + CAST(regexp_matches(h, 'biomedical') AS INTEGER) + CAST(regexp_matches(h, 'genomics') AS INTEGER) + CAST(regexp_matches(h, 'physics') AS INTEGER) + CAST(regexp_matches(h, 'chemistry') AS INTEGER) + CAST(regexp_matches(h, 'biology') AS INTEGER) + CAST(regexp_matches(h, 'ecology') AS INTEGER) + CAST(regexp_matches(h, 'climate') AS INTEGER) + CAST(regexp_matches(h, 'weather') AS INTEGER) + CAST(regexp_matches(h, 'space') AS INTEGER) + CAST(regexp_matches(h, 'nasa') AS INTEGER) + CAST(regexp_matches(h, 'cern') AS INTEGER) + CAST(regexp_matches(h, 'noaa') AS INTEGER) + CAST(regexp_matches(h, 'nih\.') AS INTEGER) + CAST(regexp_matches(h, 'nsf\.') AS INTEGER)) / 30.0 * 100.0) AS s3, ((CAST(regexp_matches(h, 'health') AS INTEGER) + CAST(regexp_matches(h, 'hospital') AS INTEGER) + CAST(regexp_matches(h, 'medical') AS INTEGER) + CAST(regexp_matches(h, 'medicine') AS INTEGER) + CAST(regexp_matches(h, 'clinic') AS INTEGER) + CAST(regexp_matches(h, 'healthcare') AS INTEGER) + CAST(regexp_matches(h, 'salud') AS INTEGER) + CAST(regexp_matches(h, 'sante') AS INTEGER) + CAST(regexp_matches(h, 'nhs') AS INTEGER) + CAST(regexp_matches(h, 'medicare') AS INTEGER) + CAST(regexp_matches(h, 'medicaid') AS INTEGER) + CAST(regexp_matches(h, 'patient') AS INTEGER) + CAST(regexp_matches(h, 'disease') AS INTEGER) + CAST(regexp_matches(h, 'treatment') AS INTEGER) + CAST(regexp_matches(h, 'therapy') AS INTEGER) + CAST(regexp_matches(h, 'pharmaceutical') AS INTEGER) + CAST(regexp_matches(h, 'drug') AS INTEGER) + CAST(regexp_matches(h, 'nursing') AS INTEGER)) / 18.0 * 100.0) AS s4, CASE WHEN regexp_matches(h, '\.org$') THEN greatest(((CAST(regexp_matches(h, '\.org(\.|$)') AS INTEGER) + CAST(regexp_matches(h, 'foundation') AS INTEGER) + CAST(regexp_matches(h, 'fundacion') AS INTEGER) + CAST(regexp_matches(h, 'ngo') AS INTEGER) + CAST(regexp_matches(h, 'nonprofit') AS INTEGER) + CAST(regexp_matches(h, 'non\-profit') AS INTEGER) + CAST(regexp_matches(h, 'charity') AS INTEGER) + CAST(regexp_matches(h, 'charitable') AS INTEGER) + CAST(regexp_matches(h, 'trust') AS INTEGER) + CAST(regexp_matches(h, 'association') AS INTEGER) + CAST(regexp_matches(h, 'society') AS INTEGER) + CAST(regexp_matches(h, 'community') AS INTEGER) + CAST(regexp_matches(h, 'humanitarian') AS INTEGER) + CAST(regexp_matches(h, 'volunteer') AS INTEGER) + CAST(regexp_matches(h, 'donation') AS INTEGER) + CAST(regexp_matches(h, 'wwf') AS INTEGER) + CAST(regexp_matches(h, 'greenpeace') AS INTEGER) + CAST(regexp_matches(h, 'amnesty') AS INTEGER) + CAST(regexp_matches(h, 'red\-cross') AS INTEGER) + CAST(regexp_matches(h, 'united\-nations') AS INTEGER) + CAST(regexp_matches(h, 'unesco') AS INTEGER)) / 21.0 * 100.0), 70.0) ELSE ((CAST(regexp_matches(h, '\.org(\.|$)') AS INTEGER) + CAST(regexp_matches(h, 'foundation') AS INTEGER) + CAST(regexp_matches(h, 'fundacion') AS INTEGER) + CAST(regexp_matches(h, 'ngo') AS INTEGER) + CAST(regexp_matches(h, 'nonprofit') AS INTEGER) + CAST(regexp_matches(h, 'non\-profit') AS INTEGER) + CAST(regexp_matches(h, 'charity') AS INTEGER) + CAST(regexp_matches(h, 'charitable') AS INTEGER) + CAST(regexp_matches(h, 'trust') AS INTEGER) + CAST(regexp_matches(h, 'association') AS INTEGER) + CAST(regexp_matches(h, 'society') AS INTEGER) + CAST(regexp_matches(h, 'community') AS INTEGER) + CAST(regexp_matches(h, 'humanitarian') AS INTEGER) + CAST(regexp_matches(h, 'volunteer') AS INTEGER) + CAST(regexp_matches(h, 'donation') AS INTEGER) + CAST(regexp_matches(h, 'wwf') AS INTEGER) + CAST(regexp_matches(h, 'greenpeace') AS INTEGER) + CAST(regexp_matches(h, 'amnesty') AS INTEGER) + CAST(regexp_matches(h, 'red\-cross') AS INTEGER) + CAST(regexp_matches(h, 'united\-nations') AS INTEGER) + CAST(regexp_matches(h, 'unesco') AS INTEGER)) / 21.0 * 100.0) END AS s5, ((CAST(regexp_matches(h, '\.com(\.|$)') AS INTEGER) + CAST(regexp_matches(h, '\.io(\.|$)') AS INTEGER) + CAST(regexp_matches(h, '\.biz(\.|$)') AS INTEGER) + CAST(regexp_matches(h, 'enterprise') AS INTEGER) + CAST(regexp_matches(h, 'company') AS INTEGER) + CAST(regexp_matches(h, 'corporation') AS INTEGER) + CAST(regexp_matches(h, 'ltd') AS INTEGER) + CAST(regexp_matches(h, 'inc') AS INTEGER) + CAST(regexp_matches(h, 'corp') AS INTEGER) + CAST(regexp_matches(h, 'gmbh') AS INTEGER) + CAST(regexp_matches(h, 'sarl') AS INTEGER) + CAST(regexp_matches(h, 'business') AS INTEGER) + CAST(regexp_matches(h, 'commercial') AS INTEGER) + CAST(regexp_matches(h, 'market') AS INTEGER) + CAST(regexp_matches(h, 'sales') AS INTEGER) + CAST(regexp_matches(h, 'product') AS INTEGER) + CAST(regexp_matches(h, 'service') AS INTEGER) + CAST(regexp_matches(h, 'consulting') AS INTEGER) + CAST(regexp_matches(h, 'solutions') AS INTEGER) + CAST(regexp_matches(h, 'technologies') AS INTEGER)) / 20.0 * 100.0) AS s6, ((CAST(regexp_matches(h, 'transport') AS INTEGER) + CAST(regexp_matches(h, 'transit') AS INTEGER) + CAST(regexp_matches(h, 'railway') AS INTEGER) + CAST(regexp_matches(h, 'rail') AS INTEGER) + CAST(regexp_matches(h, 'airport') AS INTEGER) + CAST(regexp_matches(h, 'aviation') AS INTEGER) + CAST(regexp_matches(h, 'traffic') AS INTEGER) + CAST(regexp_matches(h, 'highway') AS INTEGER) + CAST(regexp_matches(h, 'roads') AS INTEGER) + CAST(regexp_matches(h, 'mobility') AS INTEGER) + CAST(regexp_matches(h, 'logistics') AS INTEGER) + CAST(regexp_matches(h, 'shipping') AS INTEGER) + CAST(regexp_matches(h, 'freight') AS INTEGER) + CAST(regexp_matches(h, 'metro') AS INTEGER) + CAST(regexp_matches(h, 'subway') AS INTEGER) + CAST(regexp_matches(h, 'bus') AS INTEGER) + CAST(regexp_matches(h, 'ferry') AS INTEGER)) / 17.0 * 100.0) AS s7, ((CAST(regexp_matches(h, 'environment') AS INTEGER) + CAST(regexp_matches(h, 'environmental') AS INTEGER) + CAST(regexp_matches(h, 'ecology') AS INTEGER) + CAST(regexp_matches(h, 'climate') AS INTEGER) + CAST(regexp_matches(h, 'weather') AS INTEGER) + CAST(regexp_matches(h, 'meteorolog') AS INTEGER) + CAST(regexp_matches(h, 'conservation') AS INTEGER) + CAST(regexp_matches(h, 'wildlife') AS INTEGER) + CAST(regexp_matches(h, 'nature') AS INTEGER) + CAST(regexp_matches(h, 'sustainability') AS INTEGER) + CAST(regexp_matches(h, 'renewable') AS INTEGER) + CAST(regexp_matches(h, 'energy') AS INTEGER) + CAST(regexp_matches(h, 'pollution') AS INTEGER) + CAST(regexp_matches(h, 'emissions') AS INTEGER) + CAST(regexp_matches(h, 'recycling') AS INTEGER) + CAST(regexp_matches(h, 'biodiversity') AS INTEGER) + CAST(regexp_matches(h, 'ecosystem') AS INTEGER) + CAST(regexp_matches(h, 'forest') AS INTEGER)) / 18.0 * 100.0) AS s8, ((CAST(regexp_matches(h, 'agriculture') AS INTEGER) + CAST(regexp_matches(h, 'agricultural') AS INTEGER) + CAST(regexp_matches(h, 'farming') AS INTEGER) + CAST(regexp_matches(h, 'farm') AS INTEGER) + CAST(regexp_matches(h, 'crop') AS INTEGER) + CAST(regexp_matches(h, 'livestock') AS INTEGER) + CAST(regexp_matches(h, 'cattle') AS INTEGER) + CAST(regexp_matches(h, 'fisheries') AS INTEGER) + CAST(regexp_matches(h, 'aquaculture') AS INTEGER) + CAST(regexp_matches(h, 'forestry') AS INTEGER) + CAST(regexp_matches(h, 'food') AS INTEGER) + CAST(regexp_matches(h, 'nutrition') AS INTEGER) + CAST(regexp_matches(h, 'harvest') AS INTEGER) + CAST(regexp_matches(h, 'irrigation') AS INTEGER) + CAST(regexp_matches(h, 'soil') AS INTEGER) + CAST(regexp_matches(h, 'seed') AS INTEGER)) / 16.0 * 100.0) AS s9, ((CAST(regexp_matches(h, 'regional') AS INTEGER) + CAST(regexp_matches(h, 'local') AS INTEGER) + CAST(regexp_matches(h, 'district') AS INTEGER) + CAST(regexp_matches(h, 'county') AS INTEGER) + CAST(regexp_matches(h, 'borough') AS INTEGER) + CAST(regexp_matches(h, 'township') AS INTEGER) + CAST(regexp_matches(h, 'parish') AS INTEGER) + CAST(regexp_matches(h, 'metropolitan') AS INTEGER) + CAST(regexp_matches(h, 'urban') AS INTEGER) + CAST(regexp_matches(h, 'rural') AS INTEGER) + CAST(regexp_matches(h, 'geographic') AS INTEGER) + CAST(regexp_matches(h, 'spatial') AS INTEGER) + CAST(regexp_matches(h, 'mapping') AS INTEGER) + CAST(regexp_matches(h, 'cadastre') AS INTEGER) + CAST(regexp_matches(h, 'territory') AS INTEGER) + CAST(regexp_matches(h, 'zone') AS INTEGER)) / 16.0 * 100.0) AS s10 FROM (SELECT ord, url, lower(regexp_extract(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1)) AS h FROM seed_urls)),
b AS (SELECT *, list_max(list_filter([struct_pack(score := s1, np := -1, sector := 'Government'), struct_pack(score := s2, np := -2, sector := 'Educational'), struct_pack(score := s3, np := -3, sector := 'Research'), struct_pack(score := s4, np := -4, sector := 'Healthcare'), struct_pack(score := s5, np := -5, sector := 'Non-profit'), struct_pack(score := s6, np := -6, sector := 'Commercial'), struct_pack(score := s7, np := -7, sector := 'Transportation'), struct_pack(score := s8, np := -8, sector := 'Environmental'), struct_pack(score := s9, np := -9, sector := 'Agriculture'), struct_pack(score := s10, np := -10, sector := 'Regional')], lambda x: x.score > 0)) AS best FROM sc),
f AS (SELECT *, coalesce(CASE WHEN regexp_matches(h, '\.eu$') THEN struct_pack(category := 'Government', confidence := least(65.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.uk$') THEN struct_pack(category := 'Government', confidence := least(60.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.ca$') THEN struct_pack(category := 'Government', confidence := least(60.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.au$') THEN struct_pack(category := 'Government', confidence := least(60.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.nz$') THEN struct_pack(category := 'Government', confidence := least(60.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.sg$') THEN struct_pack(category := 'Government', confidence := least(60.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.cn$') THEN struct_pack(category := 'Government', confidence := least(60.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.in$') THEN struct_pack(category := 'Government', confidence := least(55.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.za$') THEN struct_pack(category := 'Government', confidence := least(55.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.my$') THEN struct_pack(category := 'Government', confidence := least(55.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.jp$') THEN struct_pack(category := 'Government', confidence := least(50.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.kr$') THEN struct_pack(category := 'Government', confidence := least(50.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.fr$') THEN struct_pack(category := 'Government', confidence := least(50.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.es$') THEN struct_pack(category := 'Government', confidence := least(50.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.it$') THEN struct_pack(category := 'Government', confidence := least(50.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.nl$') THEN struct_pack(category := 'Government', confidence := least(50.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.be$') THEN struct_pack(category := 'Government', confidence := least(50.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.ch$') THEN struct_pack(category := 'Government', confidence := least(50.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.at$') THEN struct_pack(category := 'Government', confidence := least(50.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) WHEN regexp_matches(h, '\.de$') THEN struct_pack(category := 'Regional', confidence := least(45.0 + CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees') OR contains(h, 'daten') OR contains(h, 'open') OR contains(h, 'portal')) THEN 20.0 ELSE 0.0 END, 80.0)) END, CASE WHEN len(string_split(h, '.')) > 2 THEN CASE WHEN contains(string_split(h, '.')[1], 'data') THEN struct_pack(category := 'Government', confidence := 65.0) WHEN contains(string_split(h, '.')[1], 'opendata') THEN struct_pack(category := 'Government', confidence := 70.0) WHEN contains(string_split(h, '.')[1], 'datos') THEN struct_pack(category := 'Government', confidence := 70.0) WHEN contains(string_split(h, '.')[1], 'research') THEN struct_pack(category := 'Research', confidence := 75.0) WHEN contains(string_split(h, '.')[1], 'science') THEN struct_pack(category := 'Research', confidence := 70.0) WHEN contains(string_split(h, '.')[1], 'health') THEN struct_pack(category := 'Healthcare', confidence := 70.0) WHEN contains(string_split(h, '.')[1], 'transport') THEN struct_pack(category := 'Transportation', confidence := 75.0) WHEN contains(string_split(h, '.')[1], 'environment') THEN struct_pack(category := 'Environmental', confidence := 75.0) WHEN contains(string_split(h, '.')[1], 'education') THEN struct_pack(category := 'Educational', confidence := 70.0) WHEN contains(string_split(h, '.')[1], 'portal') THEN struct_pack(category := 'Government', confidence := 60.0) WHEN contains(string_split(h, '.')[1], 'geo') THEN struct_pack(category := 'Regional', confidence := 65.0) WHEN contains(string_split(h, '.')[1], 'maps') THEN struct_pack(category := 'Regional', confidence := 65.0) WHEN contains(string_split(h, '.')[1], 'statistics') THEN struct_pack(category := 'Government', confidence := 65.0) WHEN contains(string_split(h, '.')[1], 'census') THEN struct_pack(category := 'Government', confidence := 70.0) END END, CASE WHEN (contains(h, 'dataplatform') OR contains(h, 'dataportal') OR contains(h, 'openplatform')) AND (contains(h, 'gov') OR contains(h, 'public')) THEN struct_pack(category := 'Government', confidence := 65.0) WHEN (contains(h, 'dataplatform') OR contains(h, 'dataportal') OR contains(h, 'openplatform')) AND (contains(h, 'research') OR contains(h, 'science')) THEN struct_pack(category := 'Research', confidence := 65.0) WHEN (contains(h, 'dataplatform') OR contains(h, 'dataportal') OR contains(h, 'openplatform')) THEN struct_pack(category := 'Regional', confidence := 55.0) WHEN regexp_matches(h, '\d{2,}') THEN struct_pack(category := 'Regional', confidence := 50.0) END, CASE WHEN len(string_split(h, '.')) = 2 AND (contains(h, 'data') OR contains(h, 'open')) THEN struct_pack(category := 'Government', confidence := 55.0) WHEN len(string_split(h, '.')) >= 4 AND (contains(h, 'univ') OR contains(h, 'edu') OR contains(h, 'acad')) THEN struct_pack(category := 'Educational', confidence := 60.0) WHEN len(string_split(h, '.')) >= 4 THEN struct_pack(category := 'Government', confidence := 50.0) WHEN regexp_matches(h, '[a-z]+-[a-z]+') THEN struct_pack(category := 'Regional', confidence := 55.0) END, CASE WHEN (contains(h, 'data') OR contains(h, 'datos') OR contains(h, 'donnees')) THEN struct_pack(category := 'Government', confidence := 45.0) WHEN ends_with(h, '.org') THEN struct_pack(category := 'Non-profit', confidence := 45.0) WHEN (ends_with(h, '.com') OR ends_with(h, '.io')) AND (contains(h, 'map') OR contains(h, 'geo') OR contains(h, 'city') OR contains(h, 'region') OR contains(h, 'local')) THEN struct_pack(category := 'Regional', confidence := 45.0) WHEN (ends_with(h, '.com') OR ends_with(h, '.io')) THEN struct_pack(category := 'Commercial', confidence := 40.0) ELSE struct_pack(category := 'Regional', confidence := 40.0) END) AS fb FROM b),
p AS (SELECT ord, url, CASE WHEN (url IS NULL OR NOT regexp_matches(url, '[^\s\p{Z}\x{85}]')) THEN NULL
        WHEN contains(h, '[') <> contains(h, ']') THEN struct_pack(category := 'Regional', confidence := 30.0)
        WHEN best IS NOT NULL THEN struct_pack(category := best.sector, confidence := least(best.score, 100.0))
        ELSE fb END AS pick FROM f)
SELECT ord, url, pick.category AS site_type,
  CASE WHEN pick.confidence IS NULL THEN NULL ELSE printf('%.1f%%', round_even(pick.confidence, 1)) END AS type_confidence FROM p
