SELECT page, count(*) AS views FROM {{views}} WHERE is_long GROUP BY page
