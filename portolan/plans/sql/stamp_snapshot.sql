SELECT '2026-01-04' AS tstamp, ord, url FROM seed_urls
