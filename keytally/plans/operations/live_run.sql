SELECT 'word_counts' AS output_topic, word AS msg_key, occurrences AS count, NULL::DOUBLE AS total FROM {{word_count}}
UNION ALL SELECT 'color_counts', color, users, NULL FROM {{favorite_color_count}}
UNION ALL SELECT 'balance_updates', account, posting_count, balance FROM {{balances}}
UNION ALL SELECT 'statistics_updates', transaction_id, payment_count, sum_amount FROM {{transaction_stats}}
UNION ALL SELECT 'page_counts', page, views, NULL FROM {{page_view_count}}
