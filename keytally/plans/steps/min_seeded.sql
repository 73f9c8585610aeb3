SELECT transaction_id, min_amount FROM {{transaction_stats}}
