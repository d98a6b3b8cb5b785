SELECT url, tstamp,
  regexp_replace(regexp_replace(to_json(struct_pack(
    tstamp := strftime(tstamp, '%Y-%m-%dT%H:%M:%S'), name := name, url := url, num_datasets := num_datasets,
    num_groups := num_groups, num_organizations := num_organizations, ckan_version := ckan_version,
    extensions := extensions, landed_at := strftime(landed_at, '%Y-%m-%dT%H:%M:%S')))::VARCHAR,
    ',"[a-z_]+":null', '', 'g'), '^\{"[a-z_]+":null,?', '{') AS record
FROM portal_snapshots
