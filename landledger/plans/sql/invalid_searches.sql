WITH typed_searches AS (
  SELECT search_id,
    CASE WHEN ("date_range" IS NOT NULL AND "date_range" <> '') AND contains(date_range, '~') THEN CASE WHEN regexp_full_match(trim(split_part(date_range, '~', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(trim(split_part(date_range, '~', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DATE) END END AS date_from,
    CASE WHEN ("date_range" IS NOT NULL AND "date_range" <> '') AND contains(date_range, '~') THEN CASE WHEN regexp_full_match(trim(substr(date_range, strpos(date_range, '~') + 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(trim(substr(date_range, strpos(date_range, '~') + 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DATE) END END AS date_to,
    CASE WHEN ("district" IS NOT NULL AND "district" <> '') AND contains("district", '▓~') THEN substr("district", strpos("district", '▓~') + 2) WHEN ("district" IS NOT NULL AND "district" <> '') THEN "district" END AS "district",
    CASE WHEN ("district" IS NOT NULL AND "district" <> '') AND contains("district", '▓~') THEN substr("district", 1, strpos("district", '▓~') - 1) END AS district_code,
    CASE WHEN ("use" IS NOT NULL AND "use" <> '') AND contains("use", '▓~') THEN substr("use", strpos("use", '▓~') + 2) WHEN ("use" IS NOT NULL AND "use" <> '') THEN "use" END AS "use",
    CASE WHEN ("use" IS NOT NULL AND "use" <> '') AND contains("use", '▓~') THEN substr("use", 1, strpos("use", '▓~') - 1) END AS use_code,
    CASE WHEN ("supply" IS NOT NULL AND "supply" <> '') AND contains("supply", '▓~') THEN substr("supply", strpos("supply", '▓~') + 2) WHEN ("supply" IS NOT NULL AND "supply" <> '') THEN "supply" END AS "supply",
    CASE WHEN ("supply" IS NOT NULL AND "supply" <> '') AND contains("supply", '▓~') THEN substr("supply", 1, strpos("supply", '▓~') - 1) END AS supply_code,
    CASE WHEN ("idnumber" IS NOT NULL AND "idnumber" <> '') THEN idnumber END AS idnumber,
    CASE WHEN ("location" IS NOT NULL AND "location" <> '') THEN location END AS location,
    CASE WHEN ("area" IS NOT NULL AND "area" <> '') AND regexp_extract(area, '^(<>|<=|>=|=|<|>)', 1) <> '' AND (CASE WHEN regexp_full_match(trim(substr(area, length(regexp_extract(area, '^(<>|<=|>=|=|<|>)', 1)) + 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(substr(area, length(regexp_extract(area, '^(<>|<=|>=|=|<|>)', 1)) + 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DECIMAL(18,6)) END) IS NOT NULL THEN regexp_extract(area, '^(<>|<=|>=|=|<|>)', 1) END AS area_op,
    CASE WHEN ("area" IS NOT NULL AND "area" <> '') AND regexp_extract(area, '^(<>|<=|>=|=|<|>)', 1) <> '' THEN CASE WHEN regexp_full_match(trim(substr(area, length(regexp_extract(area, '^(<>|<=|>=|=|<|>)', 1)) + 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(substr(area, length(regexp_extract(area, '^(<>|<=|>=|=|<|>)', 1)) + 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DECIMAL(18,6)) END END AS area_value,
    CASE WHEN sort_by_time THEN 'time' ELSE 'date' END AS sort,
    NOT (("date_range" IS NOT NULL AND "date_range" <> '') OR ("district" IS NOT NULL AND "district" <> '') OR ("use" IS NOT NULL AND "use" <> '') OR ("supply" IS NOT NULL AND "supply" <> '') OR ("idnumber" IS NOT NULL AND "idnumber" <> '') OR ("location" IS NOT NULL AND "location" <> '') OR ("area" IS NOT NULL AND "area" <> '')) AS "empty"
  FROM searches
),
keyed AS (
  SELECT s.*, u.code AS u_code, p.code AS p_code, d.code AS d_code
  FROM searches s
  LEFT JOIN (SELECT name, arg_max(code, ordinal) AS code FROM land_codes WHERE kind = 'use' GROUP BY name) u ON s.use = u.name
  LEFT JOIN (SELECT name, arg_max(code, ordinal) AS code FROM land_codes WHERE kind = 'supply' GROUP BY name) p ON s.supply = p.name
  LEFT JOIN (SELECT district_name AS name, min(district_code) AS code FROM districts GROUP BY district_name
             HAVING count(DISTINCT district_code) = 1) d ON s.district = d.name
),
terms AS (
  SELECT search_id,
    CASE WHEN ("date_range" IS NOT NULL AND "date_range" <> '') THEN 'date:' || date_range END AS t1,
    CASE WHEN ("district" IS NOT NULL AND "district" <> '') THEN 'district:' || CASE WHEN contains(district, '▓~') THEN district WHEN d_code IS NOT NULL THEN d_code || '▓~' || district END END AS t2,
    CASE WHEN ("use" IS NOT NULL AND "use" <> '') THEN 'use:' || CASE WHEN contains(use, '▓~') THEN use WHEN u_code IS NOT NULL THEN u_code || '▓~' || use END END AS t3,
    CASE WHEN ("supply" IS NOT NULL AND "supply" <> '') THEN 'supply:' || CASE WHEN contains(supply, '▓~') THEN supply WHEN p_code IS NOT NULL THEN p_code || '▓~' || supply END END AS t4,
    CASE WHEN ("idnumber" IS NOT NULL AND "idnumber" <> '') THEN 'idnumber:▓' || idnumber || '▓' END AS t5,
    CASE WHEN ("location" IS NOT NULL AND "location" <> '') THEN 'location:▓' || location || '▓' END AS t6,
    CASE WHEN ("area" IS NOT NULL AND "area" <> '') THEN 'area:' || area END AS t7,
    (NOT ("district" IS NOT NULL AND "district" <> '') OR contains(district, '▓~') OR d_code IS NOT NULL)
      AND (NOT ("use" IS NOT NULL AND "use" <> '') OR contains(use, '▓~') OR u_code IS NOT NULL)
      AND (NOT ("supply" IS NOT NULL AND "supply" <> '') OR contains(supply, '▓~') OR p_code IS NOT NULL) AS resolved
  FROM keyed
),
flags AS (
  SELECT s.search_id,
    COALESCE(("date_range" IS NOT NULL AND "date_range" <> '') AND (NOT contains(s.date_range, '~')
       OR (trim(split_part(s.date_range, '~', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' AND (CASE WHEN regexp_full_match(trim(split_part(s.date_range, '~', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(trim(split_part(s.date_range, '~', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DATE) END) IS NULL)
       OR (trim(substr(s.date_range, strpos(s.date_range, '~') + 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' AND (CASE WHEN regexp_full_match(trim(substr(s.date_range, strpos(s.date_range, '~') + 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(trim(substr(s.date_range, strpos(s.date_range, '~') + 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DATE) END) IS NULL)
       OR COALESCE(t.date_from > t.date_to, false)), false) AS bad_date,
    NOT k.resolved AS unknown_category,
    ("area" IS NOT NULL AND "area" <> '') AND (t.area_op IS NULL OR t.area_value IS NULL) AS bad_area,
    COALESCE(s.sort_by_date AND s.sort_by_time, false) AS both_sorts
  FROM searches s JOIN typed_searches t USING (search_id) JOIN terms k USING (search_id)
)
SELECT * FROM flags WHERE bad_date OR unknown_category OR bad_area OR both_sorts
