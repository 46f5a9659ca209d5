SELECT page_id,
  COALESCE(CASE WHEN regexp_extract(html, '共([0-9]*)页', 1) <> '' THEN TRY_CAST(regexp_extract(html, '共([0-9]*)页', 1) AS INTEGER) END, 1) AS page_count
FROM listing_pages
