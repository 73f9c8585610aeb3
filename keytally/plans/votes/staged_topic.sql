SELECT user_id, color, log_time AS voted_at FROM {{valid_votes}} WHERE is_last
