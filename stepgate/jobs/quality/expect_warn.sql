SELECT read_id, voltage,
       (SELECT count(*) FROM meter_reads WHERE (voltage BETWEEN 207 AND 253) IS NOT TRUE) AS violations
FROM meter_reads
