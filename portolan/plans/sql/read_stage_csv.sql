SELECT ord, NULLIF(url, '') AS url FROM seed_urls
