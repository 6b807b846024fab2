SELECT meter_id, read_at, read_id, received_at, usage_wh, status,
       count(DISTINCT read_id) OVER (PARTITION BY meter_id, read_at) AS n_versions
FROM meter_reads
WHERE meter_id IS NOT NULL AND read_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meter_id, read_at ORDER BY received_at DESC, read_id DESC) = 1
