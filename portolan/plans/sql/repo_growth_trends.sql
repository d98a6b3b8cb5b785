WITH r AS (SELECT *, row_number() OVER (PARTITION BY repository_name, tstamp ORDER BY landed_at DESC, stars DESC NULLS LAST, forks_count DESC NULLS LAST) AS rn FROM repo_snapshots),
k AS (SELECT repository_name, tstamp, stars, forks_count FROM r WHERE rn = 1)
SELECT repository_name, tstamp, stars, forks_count, lag(tstamp) OVER w AS prev_tstamp,
  CAST(tstamp - lag(tstamp) OVER w AS INTEGER) AS days_since_prev,
  stars - lag(stars) OVER w AS star_delta, forks_count - lag(forks_count) OVER w AS fork_delta
FROM k WINDOW w AS (PARTITION BY repository_name ORDER BY tstamp)
