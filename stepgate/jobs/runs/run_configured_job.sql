WITH all_reads AS (
    SELECT * EXCLUDE (device), 'remote' AS foo_column FROM meter_reads
    UNION ALL BY NAME
    SELECT * EXCLUDE (device), 'field' AS bar_column FROM manual_reads
)
SELECT read_id, meter_id, read_at, usage_wh, voltage, status, reader_code, foo_column, bar_column
FROM all_reads WHERE usage_wh >= 0
