SELECT meter_id, count(*) AS "count" FROM meter_reads GROUP BY ALL
