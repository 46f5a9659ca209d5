WITH typed_feed AS (
  SELECT url, feed_file, exported_at,
    CASE WHEN trim("header", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' THEN "header" END AS "header",
    CASE WHEN trim("district", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' THEN "district" END AS "district",
    CASE WHEN trim("idnumber", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' THEN "idnumber" END AS "idnumber",
    CASE WHEN trim("name", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' THEN "name" END AS "name",
    CASE WHEN trim("location", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' THEN "location" END AS "location",
    CASE WHEN regexp_full_match(trim("area", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim("area", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DECIMAL(18,6)) END AS "area",
    CASE WHEN trim("source", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' THEN "source" END AS "source",
    CASE WHEN trim("use", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' THEN "use" END AS "use",
    CASE WHEN trim("supply", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' THEN "supply" END AS "supply",
    CASE WHEN regexp_full_match(trim("duration", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim("duration", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DECIMAL(6,2)) END AS "duration",
    CASE WHEN trim("industry", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' THEN "industry" END AS "industry",
    CASE WHEN trim("grade", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' THEN "grade" END AS "grade",
    CASE WHEN regexp_full_match(trim("price", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim("price", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DECIMAL(20,4)) END AS "price",
    CASE WHEN trim("holder", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' THEN "holder" END AS "holder",
    CASE WHEN regexp_full_match(trim("plot_ratio_minimum", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim("plot_ratio_minimum", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DECIMAL(10,4)) END AS "plot_ratio_minimum",
    CASE WHEN regexp_full_match(trim("plot_ratio_maximum", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim("plot_ratio_maximum", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DECIMAL(10,4)) END AS "plot_ratio_maximum",
    CASE WHEN regexp_full_match(trim("time4handover_plan", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}') THEN TRY_CAST(replace(trim("time4handover_plan", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '/', '-') AS DATE) END AS "time4handover_plan",
    CASE WHEN regexp_full_match(trim("time4commencement_plan", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}') THEN TRY_CAST(replace(trim("time4commencement_plan", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '/', '-') AS DATE) END AS "time4commencement_plan",
    CASE WHEN regexp_full_match(trim("time4completion_plan", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}') THEN TRY_CAST(replace(trim("time4completion_plan", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '/', '-') AS DATE) END AS "time4completion_plan",
    CASE WHEN regexp_full_match(trim("time4commencement_reality", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}') THEN TRY_CAST(replace(trim("time4commencement_reality", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '/', '-') AS DATE) END AS "time4commencement_reality",
    CASE WHEN regexp_full_match(trim("time4completion_reality", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}') THEN TRY_CAST(replace(trim("time4completion_reality", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '/', '-') AS DATE) END AS "time4completion_reality",
    CASE WHEN trim("approvedby", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' THEN "approvedby" END AS "approvedby",
    CASE WHEN regexp_full_match(trim("date4sign", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}') THEN TRY_CAST(replace(trim("date4sign", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '/', '-') AS DATE) END AS "date4sign"
  FROM record_feed
),
current_feed AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY exported_at DESC, feed_file DESC) AS rn FROM typed_feed
  ) WHERE rn = 1
),
codes AS (SELECT DISTINCT kind, name, code FROM land_codes),
scope AS (
  -- (kind, name, member): record category names a search by name reaches.
  SELECT DISTINCT a.kind, a.name, c.name AS member
  FROM codes a JOIN codes c ON a.kind = c.kind
   AND (c.code = a.code OR (regexp_full_match(a.code, '[0-9]+') AND starts_with(c.code, a.code)))
),
known AS (
  SELECT district_name AS name FROM districts UNION SELECT city_name FROM districts
  UNION SELECT city_name || district_name FROM districts WHERE length(district_code) > length(city_code)
),
dscope AS (
  -- (name, member): record district names a search by name reaches.
  SELECT name, name AS member FROM known
  UNION SELECT city_name, district_name FROM districts WHERE length(district_code) > length(city_code)
  UNION SELECT city_name, city_name || district_name FROM districts WHERE length(district_code) > length(city_code)
),
typed_searches AS (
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
matches AS (
  SELECT q.search_id, q.sort, r.url, r.date4sign, r.exported_at, r.district, r.location, r.area, r.use, r.supply, r.price
  FROM typed_searches q JOIN current_feed r ON
        (q.date_from IS NULL OR r.date4sign >= q.date_from)
    AND (q.date_to IS NULL OR r.date4sign <= q.date_to)
    AND (q.district IS NULL OR EXISTS (SELECT 1 FROM dscope m WHERE m.name = q.district AND m.member = trim(r.district, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))))
    AND (q.use IS NULL OR EXISTS (SELECT 1 FROM scope m WHERE m.kind = 'use' AND m.name = q.use AND m.member = trim(r.use, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))))
    AND (q.supply IS NULL OR EXISTS (SELECT 1 FROM scope m WHERE m.kind = 'supply' AND m.name = q.supply AND m.member = trim(r.supply, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))))
    AND (q.idnumber IS NULL OR contains(r.idnumber, q.idnumber))
    AND (q.location IS NULL OR contains(r.location, q.location))
    AND (q.area_op IS NULL OR q.area_value IS NULL
         OR (q.area_op = '=' AND r.area = q.area_value) OR (q.area_op = '<>' AND r.area <> q.area_value)
         OR (q.area_op = '<' AND r.area < q.area_value) OR (q.area_op = '<=' AND r.area <= q.area_value)
         OR (q.area_op = '>' AND r.area > q.area_value) OR (q.area_op = '>=' AND r.area >= q.area_value))
  WHERE NOT q."empty"
),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY search_id ORDER BY
      CASE WHEN sort = 'date' THEN date4sign END DESC NULLS LAST,
      CASE WHEN sort = 'time' THEN exported_at END DESC NULLS LAST, url ASC) AS INTEGER) AS serial_number
  FROM matches
)
SELECT search_id, url, serial_number, CAST(ceil(serial_number / 30) AS INTEGER) AS page_no,
       district, location, area, use, supply, date4sign, price FROM numbered
WHERE ceil(serial_number / 30) <= 200
