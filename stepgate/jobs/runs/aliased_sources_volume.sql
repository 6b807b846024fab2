SELECT alias, received_at::DATE AS day, count(*) AS n_rows, count(meter_id) AS n_with_meter
FROM (
    SELECT 'df' AS alias, received_at, meter_id FROM meter_reads
    UNION ALL SELECT 'field', received_at, meter_id FROM manual_reads
    UNION ALL SELECT 'raw', received_at, NULL FROM raw_messages
    UNION ALL SELECT 'changes', received_at, meter_id FROM meter_changes
)
GROUP BY ALL
