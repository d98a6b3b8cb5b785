SELECT 'tstamp' AS column_name, CASE WHEN count(v) = 0 THEN 'text'
  WHEN count(v) FILTER (WHERE NOT regexp_matches(v, '^[+-]?\d+$')) = 0 THEN 'int'
  WHEN count(v) FILTER (WHERE TRY_CAST(v AS DOUBLE) IS NULL) = 0 THEN 'numeric'
  WHEN count(v) FILTER (WHERE lower(v) NOT IN ('true', 'false')) = 0 THEN 'bool' ELSE 'timestamp' END AS store_type
FROM (SELECT regexp_replace(strftime(tstamp, '%Y-%m-%d'), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS v FROM repo_snapshots)
UNION ALL
SELECT 'repository_name' AS column_name, CASE WHEN count(v) = 0 THEN 'text'
  WHEN count(v) FILTER (WHERE NOT regexp_matches(v, '^[+-]?\d+$')) = 0 THEN 'int'
  WHEN count(v) FILTER (WHERE TRY_CAST(v AS DOUBLE) IS NULL) = 0 THEN 'numeric'
  WHEN count(v) FILTER (WHERE lower(v) NOT IN ('true', 'false')) = 0 THEN 'bool' ELSE 'text' END AS store_type
FROM (SELECT regexp_replace(repository_name, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS v FROM repo_snapshots)
UNION ALL
SELECT 'url' AS column_name, CASE WHEN count(v) = 0 THEN 'text'
  WHEN count(v) FILTER (WHERE NOT regexp_matches(v, '^[+-]?\d+$')) = 0 THEN 'int'
  WHEN count(v) FILTER (WHERE TRY_CAST(v AS DOUBLE) IS NULL) = 0 THEN 'numeric'
  WHEN count(v) FILTER (WHERE lower(v) NOT IN ('true', 'false')) = 0 THEN 'bool' ELSE 'text' END AS store_type
FROM (SELECT regexp_replace(url, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS v FROM repo_snapshots)
UNION ALL
SELECT 'forks_count' AS column_name, CASE WHEN count(v) = 0 THEN 'text'
  WHEN count(v) FILTER (WHERE NOT regexp_matches(v, '^[+-]?\d+$')) = 0 THEN 'int'
  WHEN count(v) FILTER (WHERE TRY_CAST(v AS DOUBLE) IS NULL) = 0 THEN 'numeric'
  WHEN count(v) FILTER (WHERE lower(v) NOT IN ('true', 'false')) = 0 THEN 'bool' ELSE 'text' END AS store_type
FROM (SELECT regexp_replace(CAST(forks_count AS VARCHAR), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS v FROM repo_snapshots)
UNION ALL
SELECT 'total_releases' AS column_name, CASE WHEN count(v) = 0 THEN 'text'
  WHEN count(v) FILTER (WHERE NOT regexp_matches(v, '^[+-]?\d+$')) = 0 THEN 'int'
  WHEN count(v) FILTER (WHERE TRY_CAST(v AS DOUBLE) IS NULL) = 0 THEN 'numeric'
  WHEN count(v) FILTER (WHERE lower(v) NOT IN ('true', 'false')) = 0 THEN 'bool' ELSE 'text' END AS store_type
FROM (SELECT regexp_replace(CAST(total_releases AS VARCHAR), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS v FROM repo_snapshots)
UNION ALL
SELECT 'latest_release' AS column_name, CASE WHEN count(v) = 0 THEN 'text'
  WHEN count(v) FILTER (WHERE NOT regexp_matches(v, '^[+-]?\d+$')) = 0 THEN 'int'
  WHEN count(v) FILTER (WHERE TRY_CAST(v AS DOUBLE) IS NULL) = 0 THEN 'numeric'
  WHEN count(v) FILTER (WHERE lower(v) NOT IN ('true', 'false')) = 0 THEN 'bool' ELSE 'text' END AS store_type
FROM (SELECT regexp_replace(latest_release, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS v FROM repo_snapshots)
UNION ALL
SELECT 'release_date' AS column_name, CASE WHEN count(v) = 0 THEN 'text'
  WHEN count(v) FILTER (WHERE NOT regexp_matches(v, '^[+-]?\d+$')) = 0 THEN 'int'
  WHEN count(v) FILTER (WHERE TRY_CAST(v AS DOUBLE) IS NULL) = 0 THEN 'numeric'
  WHEN count(v) FILTER (WHERE lower(v) NOT IN ('true', 'false')) = 0 THEN 'bool' ELSE 'timestamp' END AS store_type
FROM (SELECT regexp_replace(release_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS v FROM repo_snapshots)
UNION ALL
SELECT 'stars' AS column_name, CASE WHEN count(v) = 0 THEN 'text'
  WHEN count(v) FILTER (WHERE NOT regexp_matches(v, '^[+-]?\d+$')) = 0 THEN 'int'
  WHEN count(v) FILTER (WHERE TRY_CAST(v AS DOUBLE) IS NULL) = 0 THEN 'numeric'
  WHEN count(v) FILTER (WHERE lower(v) NOT IN ('true', 'false')) = 0 THEN 'bool' ELSE 'text' END AS store_type
FROM (SELECT regexp_replace(CAST(stars AS VARCHAR), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS v FROM repo_snapshots)
UNION ALL
SELECT 'open_issues' AS column_name, CASE WHEN count(v) = 0 THEN 'text'
  WHEN count(v) FILTER (WHERE NOT regexp_matches(v, '^[+-]?\d+$')) = 0 THEN 'int'
  WHEN count(v) FILTER (WHERE TRY_CAST(v AS DOUBLE) IS NULL) = 0 THEN 'numeric'
  WHEN count(v) FILTER (WHERE lower(v) NOT IN ('true', 'false')) = 0 THEN 'bool' ELSE 'text' END AS store_type
FROM (SELECT regexp_replace(CAST(open_issues AS VARCHAR), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS v FROM repo_snapshots)
UNION ALL
SELECT 'contributors_count' AS column_name, CASE WHEN count(v) = 0 THEN 'text'
  WHEN count(v) FILTER (WHERE NOT regexp_matches(v, '^[+-]?\d+$')) = 0 THEN 'int'
  WHEN count(v) FILTER (WHERE TRY_CAST(v AS DOUBLE) IS NULL) = 0 THEN 'numeric'
  WHEN count(v) FILTER (WHERE lower(v) NOT IN ('true', 'false')) = 0 THEN 'bool' ELSE 'text' END AS store_type
FROM (SELECT regexp_replace(CAST(contributors_count AS VARCHAR), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS v FROM repo_snapshots)
UNION ALL
SELECT 'discussions' AS column_name, CASE WHEN count(v) = 0 THEN 'text'
  WHEN count(v) FILTER (WHERE NOT regexp_matches(v, '^[+-]?\d+$')) = 0 THEN 'int'
  WHEN count(v) FILTER (WHERE TRY_CAST(v AS DOUBLE) IS NULL) = 0 THEN 'numeric'
  WHEN count(v) FILTER (WHERE lower(v) NOT IN ('true', 'false')) = 0 THEN 'bool' ELSE 'text' END AS store_type
FROM (SELECT regexp_replace(CASE WHEN discussions THEN 'true' WHEN NOT discussions THEN 'false' END, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS v FROM repo_snapshots)
