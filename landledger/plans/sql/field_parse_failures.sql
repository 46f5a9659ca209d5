SELECT 'area' AS field, count(*) FILTER (WHERE trim("area", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '') AS n_nonempty,
  count(*) FILTER (WHERE trim("area", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' AND (CASE WHEN regexp_full_match(trim("area", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim("area", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DECIMAL(18,6)) END) IS NULL) AS n_failed FROM record_feed
UNION ALL
SELECT 'duration' AS field, count(*) FILTER (WHERE trim("duration", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '') AS n_nonempty,
  count(*) FILTER (WHERE trim("duration", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' AND (CASE WHEN regexp_full_match(trim("duration", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim("duration", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DECIMAL(6,2)) END) IS NULL) AS n_failed FROM record_feed
UNION ALL
SELECT 'price' AS field, count(*) FILTER (WHERE trim("price", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '') AS n_nonempty,
  count(*) FILTER (WHERE trim("price", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' AND (CASE WHEN regexp_full_match(trim("price", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim("price", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DECIMAL(20,4)) END) IS NULL) AS n_failed FROM record_feed
UNION ALL
SELECT 'plot_ratio_minimum' AS field, count(*) FILTER (WHERE trim("plot_ratio_minimum", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '') AS n_nonempty,
  count(*) FILTER (WHERE trim("plot_ratio_minimum", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' AND (CASE WHEN regexp_full_match(trim("plot_ratio_minimum", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim("plot_ratio_minimum", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DECIMAL(10,4)) END) IS NULL) AS n_failed FROM record_feed
UNION ALL
SELECT 'plot_ratio_maximum' AS field, count(*) FILTER (WHERE trim("plot_ratio_maximum", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '') AS n_nonempty,
  count(*) FILTER (WHERE trim("plot_ratio_maximum", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' AND (CASE WHEN regexp_full_match(trim("plot_ratio_maximum", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim("plot_ratio_maximum", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) AS DECIMAL(10,4)) END) IS NULL) AS n_failed FROM record_feed
UNION ALL
SELECT 'time4handover_plan' AS field, count(*) FILTER (WHERE trim("time4handover_plan", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '') AS n_nonempty,
  count(*) FILTER (WHERE trim("time4handover_plan", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' AND (CASE WHEN regexp_full_match(trim("time4handover_plan", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}') THEN TRY_CAST(replace(trim("time4handover_plan", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '/', '-') AS DATE) END) IS NULL) AS n_failed FROM record_feed
UNION ALL
SELECT 'time4commencement_plan' AS field, count(*) FILTER (WHERE trim("time4commencement_plan", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '') AS n_nonempty,
  count(*) FILTER (WHERE trim("time4commencement_plan", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' AND (CASE WHEN regexp_full_match(trim("time4commencement_plan", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}') THEN TRY_CAST(replace(trim("time4commencement_plan", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '/', '-') AS DATE) END) IS NULL) AS n_failed FROM record_feed
UNION ALL
SELECT 'time4completion_plan' AS field, count(*) FILTER (WHERE trim("time4completion_plan", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '') AS n_nonempty,
  count(*) FILTER (WHERE trim("time4completion_plan", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' AND (CASE WHEN regexp_full_match(trim("time4completion_plan", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}') THEN TRY_CAST(replace(trim("time4completion_plan", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '/', '-') AS DATE) END) IS NULL) AS n_failed FROM record_feed
UNION ALL
SELECT 'time4commencement_reality' AS field, count(*) FILTER (WHERE trim("time4commencement_reality", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '') AS n_nonempty,
  count(*) FILTER (WHERE trim("time4commencement_reality", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' AND (CASE WHEN regexp_full_match(trim("time4commencement_reality", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}') THEN TRY_CAST(replace(trim("time4commencement_reality", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '/', '-') AS DATE) END) IS NULL) AS n_failed FROM record_feed
UNION ALL
SELECT 'time4completion_reality' AS field, count(*) FILTER (WHERE trim("time4completion_reality", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '') AS n_nonempty,
  count(*) FILTER (WHERE trim("time4completion_reality", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' AND (CASE WHEN regexp_full_match(trim("time4completion_reality", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}') THEN TRY_CAST(replace(trim("time4completion_reality", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '/', '-') AS DATE) END) IS NULL) AS n_failed FROM record_feed
UNION ALL
SELECT 'date4sign' AS field, count(*) FILTER (WHERE trim("date4sign", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '') AS n_nonempty,
  count(*) FILTER (WHERE trim("date4sign", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' AND (CASE WHEN regexp_full_match(trim("date4sign", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}') THEN TRY_CAST(replace(trim("date4sign", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)), '/', '-') AS DATE) END) IS NULL) AS n_failed FROM record_feed
