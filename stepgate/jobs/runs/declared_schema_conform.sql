SELECT meter_id::VARCHAR AS meter_id, read_at, read_id, usage_wh::BIGINT AS usage_wh, status FROM manual_reads
