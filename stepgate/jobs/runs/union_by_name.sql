SELECT read_id, meter_id, usage_wh, voltage, NULL::VARCHAR AS reader_code, NULL::VARCHAR AS note,
       device IS NOT NULL AS has_device, device.model AS model, device.firmware AS firmware,
       NULL::INTEGER AS battery_pct, len(flags)::INTEGER AS n_flags
FROM meter_reads
UNION ALL
SELECT read_id, meter_id, usage_wh, NULL, reader_code, note, device IS NOT NULL, device.model, NULL,
       device.battery_pct, NULL
FROM manual_reads
