SELECT received_at::DATE AS day, count(*) AS n_rows, count(*) FILTER ((usage_wh >= 0) IS NOT TRUE) AS bad_rows,
       bad_rows / n_rows AS failure_rate, 10 * bad_rows <= n_rows AS accepted,
       if(accepted, n_rows - bad_rows, 0) AS stored_rows
FROM meter_reads
GROUP BY 1
