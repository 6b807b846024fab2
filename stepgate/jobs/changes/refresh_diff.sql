WITH keyed AS (
    SELECT * FROM meter_reads WHERE meter_id IS NOT NULL AND read_at IS NOT NULL
), earlier AS (
    SELECT meter_id, read_at, usage_wh AS old_wh FROM keyed WHERE received_at < TIMESTAMP '2025-02-01'
    QUALIFY row_number() OVER (PARTITION BY meter_id, read_at ORDER BY received_at DESC, read_id DESC) = 1 AND usage_wh >= 0
), later AS (
    SELECT meter_id, read_at, usage_wh AS new_wh FROM keyed
    QUALIFY row_number() OVER (PARTITION BY meter_id, read_at ORDER BY received_at DESC, read_id DESC) = 1 AND usage_wh >= 0
)
SELECT meter_id, read_at,
       CASE WHEN old_wh IS NULL THEN 'added' WHEN new_wh IS NULL THEN 'removed' ELSE 'altered' END AS change,
       old_wh, new_wh
FROM earlier FULL JOIN later USING (meter_id, read_at)
WHERE old_wh IS DISTINCT FROM new_wh
