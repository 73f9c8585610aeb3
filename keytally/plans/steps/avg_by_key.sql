SELECT transaction_id, avg_amount FROM {{transaction_stats}}
