SELECT type, count(DISTINCT ord) AS positions, count(DISTINCT package_id) AS packages, arg_max(page_count, ord) AS reported,
  greatest(arg_max(page_count, ord) - count(DISTINCT package_id), 0) AS missing,
  arg_max(page_count, ord) <= count(DISTINCT package_id) AS complete
FROM packages GROUP BY type
