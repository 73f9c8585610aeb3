WITH RECURSIVE known AS (SELECT DISTINCT page FROM {{views}}),
links AS (SELECT DISTINCT from_page, to_page FROM {{moves}}),
reached(page, depth) USING KEY (page) AS (
    SELECT page, 0 FROM known WHERE page = '/'
    UNION ALL
    SELECT DISTINCT to_page, depth + 1
    FROM reached JOIN links ON from_page = page
    WHERE to_page NOT IN (SELECT page FROM recurring.reached)
)
SELECT page, depth FROM known LEFT JOIN reached USING (page)
