SELECT read_id, meter_id, read_at, usage_wh,
       concat_ws(',', if(meter_id IS NULL, 'has_meter', NULL), if(read_at IS NULL, 'has_time', NULL),
                 if(usage_wh >= 0, NULL, 'usage')) AS broken
FROM meter_reads
WHERE broken <> ''
