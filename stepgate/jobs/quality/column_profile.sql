SELECT 'read_id' AS column_name, count(*) AS n_rows, count(*) - count(read_id) AS n_null,
       count(DISTINCT read_id) AS n_distinct, NULL::BIGINT AS n_blank, NULL::INTEGER AS max_length FROM meter_reads
UNION ALL SELECT 'meter_id', count(*), count(*) - count(meter_id), count(DISTINCT meter_id),
       NULL, NULL FROM meter_reads
UNION ALL SELECT 'read_at', count(*), count(*) - count(read_at), count(DISTINCT read_at),
       NULL, NULL FROM meter_reads
UNION ALL SELECT 'received_at', count(*), count(*) - count(received_at), count(DISTINCT received_at),
       NULL, NULL FROM meter_reads
UNION ALL SELECT 'usage_wh', count(*), count(*) - count(usage_wh), count(DISTINCT usage_wh),
       NULL, NULL FROM meter_reads
UNION ALL SELECT 'status', count(*), count(*) - count(status), count(DISTINCT status),
       count(*) FILTER (trim(status, ' ') = ''), max(length(status))::INTEGER FROM meter_reads
UNION ALL SELECT 'attrs', count(*), count(*) - count(attrs), count(DISTINCT attrs),
       count(*) FILTER (trim(attrs, ' ') = ''), max(length(attrs))::INTEGER FROM meter_reads
UNION ALL SELECT 'device.model', count(*), count(*) - count(device.model), count(DISTINCT device.model),
       count(*) FILTER (trim(device.model, ' ') = ''), max(length(device.model))::INTEGER FROM meter_reads
UNION ALL SELECT 'device.firmware', count(*), count(*) - count(device.firmware), count(DISTINCT device.firmware),
       count(*) FILTER (trim(device.firmware, ' ') = ''), max(length(device.firmware))::INTEGER FROM meter_reads
