WITH all_reads AS (
    SELECT * EXCLUDE (device), 'remote' AS foo_column FROM meter_reads
    UNION ALL BY NAME
    SELECT * EXCLUDE (device), 'field' AS bar_column FROM manual_reads
)
SELECT meter_id, count(foo_column) AS remote_rows, count(bar_column) AS field_rows,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM all_reads ANTI JOIN meters USING (meter_id)
WHERE meter_id IS NOT NULL
GROUP BY meter_id
