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
)
SELECT * FROM typed_searches
