-- Publishing and decoding must give back the statistics themselves.
SELECT * FROM {{transaction_stats}}
