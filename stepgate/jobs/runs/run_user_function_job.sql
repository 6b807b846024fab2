SELECT meter_id::VARCHAR AS id, sum(usage_wh)::BIGINT AS value
FROM (SELECT DISTINCT read_id, meter_id, usage_wh FROM meter_reads WHERE meter_id IS NOT NULL AND usage_wh >= 10)
GROUP BY meter_id
