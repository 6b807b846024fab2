SELECT status, count(*) FILTER (usage_wh >= 0) AS prod_rows, count(*) FILTER (voltage BETWEEN 207 AND 253) AS dev_rows
FROM meter_reads
WHERE usage_wh >= 0 OR voltage BETWEEN 207 AND 253
GROUP BY status
