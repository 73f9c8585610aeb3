SELECT transaction_id, sum_amount FROM {{transaction_stats}}
