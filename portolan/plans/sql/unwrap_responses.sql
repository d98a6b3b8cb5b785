SELECT key, endpoint, rank, attempt, fetched_at, kind,
  CASE WHEN kind <> 'ok' THEN NULL
       WHEN endpoint NOT IN ('home', 'about', 'manifest') AND is_obj AND try(json_exists(body, '$.success')) THEN try(json_extract(body, '$.result'))::VARCHAR
       ELSE body END AS result
FROM (SELECT *,
  coalesce(regexp_matches(coalesce(body, ''), '^\s*\{') AND json_valid(body), false) AS is_obj,
  CASE WHEN status IS NULL THEN 'no_answer' WHEN status <> 200 THEN 'http_error'
       WHEN endpoint IN ('home', 'about', 'manifest') THEN 'ok'
       WHEN contains(lower(coalesce(content_type, '')), 'html') THEN 'challenge'
       WHEN NOT coalesce(json_valid(body), false) THEN 'bad_json'
       WHEN regexp_matches(coalesce(body, ''), '^\s*\{') AND TRY_CAST(try(json_extract_string(body, '$.success')) AS BOOLEAN) = false THEN 'api_error'
       ELSE 'ok' END AS kind
  FROM responses)
