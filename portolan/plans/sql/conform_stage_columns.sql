SELECT ord, url, CAST(NULL AS VARCHAR) AS title, CAST(NULL AS VARCHAR) AS name FROM seed_urls
