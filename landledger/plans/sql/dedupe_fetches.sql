WITH f AS (
  SELECT 'listing' AS kind, page_id AS id, url, search_id, page_no, fetched_at FROM listing_pages
  UNION ALL SELECT 'detail', fetch_id, url, NULL, NULL, fetched_at FROM detail_pages
)
SELECT kind, id, url, search_id, page_no, fetched_at, n_fetches FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, url, search_id, page_no ORDER BY fetched_at DESC, id DESC) AS rn,
         count(*) OVER (PARTITION BY kind, url, search_id, page_no) AS n_fetches
  FROM f
) WHERE rn = 1
