SELECT 'listing' AS kind, page_id AS id, url, search_id, page_no, status, fetched_at, html FROM listing_pages
UNION ALL
SELECT 'detail', fetch_id, url, NULL, NULL, status, fetched_at, html FROM detail_pages
