WITH totals AS (
    SELECT count(*) AS n,
           count(*) FILTER ((usage_wh >= 0) IS NOT TRUE) AS bad_usage,
           count(*) FILTER ((voltage BETWEEN 207 AND 253) IS NOT TRUE) AS bad_voltage,
           count(*) FILTER ((usage_wh >= 0 AND meter_id IS NOT NULL) IS NOT TRUE) AS unusable,
           count(*) - count(read_id) AS without_id
    FROM meter_reads
), cases AS (
    SELECT 1 AS case_number, 0::BIGINT AS warn_rows, bad_usage AS drop_rows, bad_usage AS fail_rows, n FROM totals
    UNION ALL SELECT 2, 0, bad_usage, bad_usage, n FROM totals
    UNION ALL SELECT 3, bad_voltage, unusable, without_id, n FROM totals
    UNION ALL SELECT 4, n, n, 0, n FROM totals
    UNION ALL SELECT 5, 0, n, n, n FROM totals
)
SELECT * EXCLUDE (n), if(fail_rows > 0, 'failed', 'published') AS outcome,
       if(fail_rows > 0, NULL, n - drop_rows) AS stored_rows
FROM cases
