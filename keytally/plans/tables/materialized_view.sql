SELECT user_id, theme FROM {{latest_by_key}}
