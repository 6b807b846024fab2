WITH judged AS (
    SELECT *, nullif(concat_ws(',',
        CASE WHEN meter_id IS NULL THEN 'has_meter' END,
        CASE WHEN read_at IS NULL THEN 'has_time' END,
        CASE WHEN usage_wh < -100 THEN 'usage' END), '') AS broken
    FROM meter_reads
)
SELECT CASE WHEN broken IS NULL THEN 'clean' ELSE 'quarantine' END AS location,
       read_id, meter_id, read_at, usage_wh, status,
       broken IS NULL AND (usage_wh >= 0) IS NOT TRUE AS released, broken
FROM judged
