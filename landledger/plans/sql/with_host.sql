SELECT 'listing' AS kind, page_id AS id, url, CASE WHEN contains(url, '://') THEN lower(regexp_extract(regexp_extract(regexp_extract(url, '://([^/?#]*)', 1), '([^@]*)$', 1), '^([^:]*)', 1)) END AS host FROM listing_pages
UNION ALL
SELECT 'detail', fetch_id, url, CASE WHEN contains(url, '://') THEN lower(regexp_extract(regexp_extract(regexp_extract(url, '://([^/?#]*)', 1), '([^@]*)$', 1), '^([^:]*)', 1)) END FROM detail_pages
