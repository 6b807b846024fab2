WITH reads AS (
    SELECT DISTINCT read_id, meter_id, read_at, usage_wh FROM meter_reads
    WHERE meter_id IS NOT NULL AND read_at IS NOT NULL
), events AS (
    SELECT * FROM meter_changes WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY meter_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT read_id, r.meter_id, usage_wh,
       CASE WHEN e.change_id IS NULL THEN m.max_wh WHEN e.op = 'upsert' THEN e.max_wh END AS limit_wh, e.change_id
FROM reads r
ASOF LEFT JOIN events e ON r.meter_id = e.meter_id AND r.read_at >= e.changed_at
LEFT JOIN meters m ON r.meter_id = m.meter_id
WHERE usage_wh > limit_wh
