SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at) FROM view_outbox
