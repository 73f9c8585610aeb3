-- A crash and a restart must leave no trace in the result.
SELECT * FROM {{global_transaction_stats}}
