SELECT transaction_id, max_amount FROM {{transaction_stats}}
