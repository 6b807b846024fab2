SELECT *, count(*) OVER day_before AS window_reads, (sum(usage_wh) OVER day_before)::BIGINT AS window_wh
FROM (
    SELECT DISTINCT read_id, meter_id, read_at, usage_wh FROM meter_reads
    WHERE meter_id IS NOT NULL AND read_at IS NOT NULL AND usage_wh >= 0
)
WINDOW day_before AS (
    PARTITION BY meter_id ORDER BY read_at RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY usage_wh * window_reads > 2 * window_wh
