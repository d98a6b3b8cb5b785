WITH c AS (SELECT package_id, coalesce(
    list_filter(resources, lambda r: starts_with(r.name, 'export'))[1],
    list_filter(resources, lambda r: r.name = 'export')[1],
    list_filter(resources, lambda r: r.id = 'export')[1]) AS r FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY ord) AS rn FROM packages WHERE true) WHERE rn = 1))
SELECT package_id, r.id AS resource_id, r.name AS resource_name, r.datastore_active AS datastore_active FROM c WHERE r IS NOT NULL
