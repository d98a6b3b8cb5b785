SELECT name AS ref, name, package_id, true AS found FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY ord) AS rn FROM packages WHERE private = false) WHERE rn = 1)
