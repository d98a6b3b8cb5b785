WITH s AS (SELECT ord, url, (CASE WHEN (url IS NULL OR NOT regexp_matches(url, '[^\s\p{Z}\x{85}]')) THEN '' ELSE regexp_replace((CASE WHEN starts_with(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'http://') OR starts_with(regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), 'https://') THEN regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') ELSE 'https://' || regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END), '/+$', '') END) AS key FROM seed_urls),
a AS (SELECT *, CAST(fetched_at AS DATE) AS d, (status = 200 AND json_valid(body)) AS ok FROM responses WHERE endpoint IN ('status_show', 'group_list', 'organization_list', 'package_list')),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key, endpoint ORDER BY d DESC, coalesce(ok, false) DESC, rank, attempt, fetched_at, body DESC) AS rn FROM a) WHERE rn = 1
      AND coalesce(ok, false) AND TRY_CAST(try(json_extract_string(body, '$.success')) AS BOOLEAN) = true),
w AS (SELECT key, max(CASE WHEN endpoint = 'status_show' THEN body END) AS bt, max(CASE WHEN endpoint = 'group_list' THEN body END) AS bg,
        max(CASE WHEN endpoint = 'organization_list' THEN body END) AS bo, max(CASE WHEN endpoint = 'package_list' THEN body END) AS bp FROM t GROUP BY key),
j AS (SELECT s.ord, s.url, w.*, coalesce(try(json_type(w.bt, '$.result')) = 'OBJECT', false) AS is_obj FROM s LEFT JOIN w ON w.key = s.key AND s.key <> '')
SELECT ord, url, CASE WHEN is_obj THEN coalesce(try(json_extract_string(bt, '$.result.ckan_version')), '') ELSE '' END AS ckan_version, CASE WHEN is_obj THEN coalesce(try(json_extract_string(bt, '$.result.site_description')), '') ELSE '' END AS description, CASE WHEN is_obj THEN coalesce(try(json_extract_string(bt, '$.result.site_title')), '') ELSE '' END AS api_title,
  CASE WHEN is_obj THEN coalesce(try(json_extract_string(bt, '$.result.error_emails_to')), '') ELSE '' END AS contact_email, CASE WHEN is_obj THEN coalesce(try(json_extract_string(bt, '$.result.locale_default')), '') ELSE '' END AS primary_language,
  CASE WHEN is_obj AND try(json_type(bt, '$.result.extensions')) = 'ARRAY' THEN coalesce(array_to_string(TRY_CAST(json_extract(bt, '$.result.extensions') AS VARCHAR[]), ', '), '') ELSE '' END AS extensions,
  CAST(coalesce((CASE WHEN try(json_type(bg, '$.result')) = 'ARRAY' THEN json_array_length(bg, '$.result') END), 0) AS BIGINT) AS num_groups, CAST(coalesce((CASE WHEN try(json_type(bo, '$.result')) = 'ARRAY' THEN json_array_length(bo, '$.result') END), 0) AS BIGINT) AS num_organizations,
  CAST(coalesce((CASE WHEN try(json_type(bp, '$.result')) = 'ARRAY' THEN json_array_length(bp, '$.result') END), 0) AS BIGINT) AS num_datasets
FROM j
