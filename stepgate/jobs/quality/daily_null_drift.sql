WITH flags AS (
    SELECT received_at::DATE AS day, COLUMNS(* EXCLUDE (device)) IS NULL,
           device.model IS NULL AS "device.model", device.firmware IS NULL AS "device.firmware"
    FROM meter_reads
), days AS (
    SELECT column_name, day, count(*) AS n_rows, count(*) FILTER (is_null) AS n_null
    FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (day)) INTO NAME column_name VALUE is_null)
    GROUP BY ALL
), compared AS (
    SELECT d.column_name, d.day, d.n_rows, d.n_null, d.n_null / d.n_rows AS null_rate,
           sum(other.n_null) / sum(other.n_rows) AS usual_rate
    FROM days d JOIN days other ON other.column_name = d.column_name AND other.day <> d.day
    GROUP BY ALL
)
SELECT * FROM compared
WHERE n_null > 2 * n_rows * usual_rate AND n_null > n_rows * usual_rate + 5 * sqrt(n_rows * usual_rate + 1)
