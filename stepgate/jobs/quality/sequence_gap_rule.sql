SELECT meter_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (
    SELECT meter_id, lag(read_at) OVER (PARTITION BY meter_id ORDER BY read_at) AS gap_start, read_at AS gap_end
    FROM meter_reads WHERE meter_id IS NOT NULL AND read_at IS NOT NULL
)
WHERE gap_end > gap_start + INTERVAL 72 HOUR
