WITH all_reads AS (
    SELECT * EXCLUDE (device), 'remote' AS foo_column FROM meter_reads
    UNION ALL BY NAME
    SELECT * EXCLUDE (device), 'field' AS bar_column FROM manual_reads
), silver AS (
    SELECT * FROM all_reads WHERE meter_id IS NOT NULL AND read_at IS NOT NULL AND usage_wh >= 0
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, read_at ORDER BY received_at DESC, bar_column NULLS LAST, read_id DESC) = 1
)
SELECT district, read_at::DATE AS day, count(*) AS n_reads, count(DISTINCT meter_id) AS n_meters,
       sum(usage_wh)::BIGINT AS total_wh
FROM silver LEFT JOIN meters USING (meter_id)
GROUP BY ALL
