SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at) FROM sessions
