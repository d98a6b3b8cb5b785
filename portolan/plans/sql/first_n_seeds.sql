SELECT ord, url FROM seed_urls ORDER BY ord LIMIT 25
