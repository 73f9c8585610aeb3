SELECT msg_key, count(*) AS records FROM page_views WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL GROUP BY msg_key
