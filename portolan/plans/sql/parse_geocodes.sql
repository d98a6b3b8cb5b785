SELECT key, endpoint, fetched_at, CAST(printf('%.5f', lat) AS DECIMAL(8,5)) AS latitude, CAST(printf('%.5f', lon) AS DECIMAL(8,5)) AS longitude FROM (SELECT *, CASE WHEN lat0 IS NOT NULL AND lon0 IS NOT NULL THEN lat0 END AS lat, CASE WHEN lat0 IS NOT NULL AND lon0 IS NOT NULL THEN lon0 END AS lon FROM (
  SELECT *, CASE WHEN endpoint = 'geocode_nominatim' THEN TRY_CAST(try(json_extract_string(body, '$[0].lat')) AS DOUBLE)
                 ELSE TRY_CAST(try(json_extract(body, '$.features[0].geometry.coordinates[1]')) AS DOUBLE) END AS lat0,
            CASE WHEN endpoint = 'geocode_nominatim' THEN TRY_CAST(try(json_extract_string(body, '$[0].lon')) AS DOUBLE)
                 ELSE TRY_CAST(try(json_extract(body, '$.features[0].geometry.coordinates[0]')) AS DOUBLE) END AS lon0
  FROM responses WHERE endpoint IN ('geocode_nominatim', 'geocode_photon'))) WHERE status = 200
