SELECT broken, if(broken = '', 0, len(string_split(broken, ',')))::INTEGER AS n_broken, count(*) AS n_rows
FROM (
    SELECT concat_ws(',',
        if(meter_id IS NOT NULL, NULL, 'has_meter'),
        if(read_at <= received_at, NULL, 'timely'),
        if(usage_wh >= 0, NULL, 'usage'),
        if(voltage BETWEEN 207 AND 253, NULL, 'voltage'),
        if(status IN ('ok', 'estimated'), NULL, 'status')) AS broken
    FROM meter_reads
)
GROUP BY broken
