WITH resolved AS (
  SELECT r.url, r.feed_file, r.exported_at, r.district, d.code AS district_code, r.use, u.code AS use_code,
         r.supply, s.code AS supply_code
  FROM record_feed r
  LEFT JOIN (SELECT name, arg_max(code, ordinal) AS code FROM land_codes WHERE kind = 'use' GROUP BY name) u
    ON trim(r.use, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) = u.name
  LEFT JOIN (SELECT name, arg_max(code, ordinal) AS code FROM land_codes WHERE kind = 'supply' GROUP BY name) s
    ON trim(r.supply, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) = s.name
  LEFT JOIN (
    SELECT name, min(district_code) AS code FROM (
      SELECT district_name AS name, district_code FROM districts
      UNION ALL SELECT city_name || district_name, district_code FROM districts
    ) GROUP BY name HAVING count(DISTINCT district_code) = 1
  ) d ON trim(r.district, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) = d.name
)
SELECT * FROM resolved
