WITH measured AS (SELECT read_id, meter_id, usage_wh, voltage, status FROM meter_reads WHERE usage_wh >= 0)
SELECT 'billable' AS target, * FROM measured WHERE status IN ('ok', 'estimated')
UNION ALL
SELECT 'suspect', * FROM measured WHERE voltage < 207 OR voltage > 253 OR isnan(voltage)
