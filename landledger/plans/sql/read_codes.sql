SELECT kind, name, arg_max(code, ordinal) AS code, CAST(count(*) AS INTEGER) AS n_entries,
  list(code ORDER BY ordinal) AS all_codes
FROM (SELECT DISTINCT kind, ordinal, name, code FROM land_codes)
GROUP BY kind, name
