SELECT DISTINCT member_name, ancestor_code FROM (
  SELECT district_name AS member_name, district_code AS ancestor_code FROM districts WHERE length(district_code) > length(city_code)
  UNION ALL SELECT district_name, city_code FROM districts WHERE length(district_code) > length(city_code)
  UNION ALL SELECT city_name || district_name, district_code FROM districts WHERE length(district_code) > length(city_code)
  UNION ALL SELECT city_name || district_name, city_code FROM districts WHERE length(district_code) > length(city_code)
  UNION ALL SELECT district_name, district_code FROM districts WHERE district_code = city_code
)
