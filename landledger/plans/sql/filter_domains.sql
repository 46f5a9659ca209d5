SELECT fetch_id, url, host FROM (SELECT fetch_id, url, CASE WHEN contains(url, '://') THEN lower(regexp_extract(regexp_extract(regexp_extract(url, '://([^/?#]*)', 1), '([^@]*)$', 1), '^([^:]*)', 1)) END AS host FROM detail_pages)
WHERE host = 'portal.example' OR ends_with(host, '.portal.example')
