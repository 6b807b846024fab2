SELECT read_id, meter_id, 'loaded' AS status, 7 AS batch, 0.25::DOUBLE AS share, true AS is_final,
       NULL::VARCHAR AS remark
FROM manual_reads
