WITH keyed AS (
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
)
SELECT search_id, CASE WHEN resolved THEN concat_ws('|', t1, t2, t3, t4, t5, t6, t7) END AS condition_key, resolved FROM terms
