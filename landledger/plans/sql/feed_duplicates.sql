SELECT url, count(*) AS n_rows,
  count(DISTINCT ("url", "header", "district", "idnumber", "name", "location", "area", "source", "use", "supply", "duration", "industry", "grade", "price", "paid_plan", "holder", "plot_ratio_minimum", "plot_ratio_maximum", "time4handover_plan", "time4commencement_plan", "time4completion_plan", "time4commencement_reality", "time4completion_reality", "approvedby", "date4sign", feed_file, exported_at)) AS n_distinct_rows,
  count(DISTINCT ("url", "header", "district", "idnumber", "name", "location", "area", "source", "use", "supply", "duration", "industry", "grade", "price", "paid_plan", "holder", "plot_ratio_minimum", "plot_ratio_maximum", "time4handover_plan", "time4commencement_plan", "time4completion_plan", "time4commencement_reality", "time4completion_reality", "approvedby", "date4sign")) AS n_versions,
  count(DISTINCT feed_file) AS n_files
FROM record_feed GROUP BY url HAVING count(*) > 1
