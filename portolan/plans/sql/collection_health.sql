WITH k AS (SELECT DISTINCT *, CASE WHEN status IS NULL THEN 'no_answer' WHEN status <> 200 THEN 'http_error'
    WHEN endpoint IN ('home', 'about', 'manifest') THEN 'ok' WHEN contains(lower(coalesce(content_type, '')), 'html') THEN 'challenge'
    WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
    WHEN json_type(body) = 'OBJECT' AND json_extract_string(body, '$.success') = 'false' THEN 'api_error' ELSE 'ok' END AS kind
  FROM responses)
SELECT CAST(fetched_at AS DATE) AS day, endpoint, count(*) AS calls, count(*) FILTER (kind = 'ok') AS ok,
  count(*) FILTER (kind = 'no_answer') AS no_answer, count(*) FILTER (kind = 'http_error') AS http_error,
  count(*) FILTER (kind = 'challenge') AS challenge, count(*) FILTER (kind = 'bad_json') AS bad_json,
  count(*) FILTER (kind = 'api_error') AS api_error, count(DISTINCT key) AS entities,
  count(DISTINCT key) FILTER (kind = 'ok') AS answered, count(DISTINCT key) FILTER (kind = 'ok') / count(DISTINCT key) AS answered_share
FROM k GROUP BY ALL
