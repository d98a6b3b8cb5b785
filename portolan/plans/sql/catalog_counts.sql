SELECT type, count(DISTINCT package_id) AS n FROM packages WHERE private = false GROUP BY type
