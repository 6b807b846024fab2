WITH silences AS (
    SELECT meter_id, lag(read_at) OVER (PARTITION BY meter_id ORDER BY read_at) AS gap_start, read_at AS gap_end
    FROM meter_reads WHERE meter_id IS NOT NULL AND read_at IS NOT NULL
    QUALIFY gap_end > gap_start + INTERVAL 72 HOUR
), events AS (
    SELECT meter_id, changed_at, change_id, op, tariff FROM meter_changes WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY meter_id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT meter_id, '-infinity'::TIMESTAMP, NULL, 'upsert', tariff FROM meters
), periods AS (
    SELECT *, coalesce(lead(changed_at) OVER (PARTITION BY meter_id ORDER BY changed_at), 'infinity') AS valid_to
    FROM events QUALIFY op = 'upsert'
)
SELECT meter_id, gap_start, gap_end, greatest(gap_start, changed_at) AS overlap_start,
       least(gap_end, valid_to) AS overlap_end,
       (epoch_us(overlap_end) - epoch_us(overlap_start)) // 1000000 AS overlap_seconds, change_id, tariff
FROM silences JOIN periods USING (meter_id)
WHERE changed_at < gap_end AND gap_start < valid_to
