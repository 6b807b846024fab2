SELECT meter_id, read_at, count(*) AS n_rows, count(DISTINCT read_id) AS n_ids,
       count(DISTINCT usage_wh) + (count(usage_wh) < count(*))::BIGINT AS n_values,
       CASE WHEN n_ids = 1 THEN 'redelivery' WHEN n_values = 1 THEN 'resend' ELSE 'conflict' END AS cause
FROM meter_reads
WHERE meter_id IS NOT NULL AND read_at IS NOT NULL
GROUP BY meter_id, read_at
HAVING count(*) > 1
