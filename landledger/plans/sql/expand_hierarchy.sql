WITH codes AS (SELECT DISTINCT kind, code, name FROM land_codes)
SELECT DISTINCT c.kind, c.code, c.name, a.code AS ancestor_code, a.name AS ancestor_name
FROM codes c JOIN codes a ON c.kind = a.kind
 AND (a.code = c.code OR (regexp_full_match(a.code, '[0-9]+') AND starts_with(c.code, a.code)))
