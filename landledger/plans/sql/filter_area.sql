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
)
SELECT url, feed_file, exported_at, "area" FROM typed_feed
WHERE area >= 5
