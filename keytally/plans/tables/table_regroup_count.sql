SELECT theme, count(user_id) AS users
FROM (SELECT DISTINCT msg_value AS theme FROM user_themes WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL)
LEFT JOIN {{latest_by_key}} USING (theme)
GROUP BY theme
