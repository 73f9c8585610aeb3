SELECT 1 AS snapshot_no, page, count(*) AS views
FROM {{views}}
WHERE is_long AND log_time < TIMESTAMP '2024-03-11'
GROUP BY page
UNION ALL
SELECT 2, * FROM {{page_view_count}}
