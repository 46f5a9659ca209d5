SELECT "url", "header", "district", "idnumber", "name", "location", "area", "source", "use", "supply", "duration", "industry", "grade", "price", "holder", "plot_ratio_minimum", "plot_ratio_maximum", "time4handover_plan", "time4commencement_plan", "time4completion_plan", "time4commencement_reality", "time4completion_reality", "approvedby", "date4sign", paid_plan, feed_file, exported_at FROM record_feed
