WITH reads AS (
    SELECT DISTINCT read_id, meter_id, read_at, usage_wh, received_at FROM meter_reads
), offenders AS (
    SELECT 'has_meter' AS rule_name, * FROM reads WHERE meter_id IS NULL
    UNION ALL SELECT 'timely', * FROM reads WHERE (read_at <= received_at) IS NOT TRUE
    UNION ALL SELECT 'usage', * FROM reads WHERE (usage_wh BETWEEN 0 AND 100000) IS NOT TRUE
    UNION ALL SELECT 'has_id', * FROM reads WHERE read_id IS NULL
)
SELECT rule_name,
       (row_number() OVER (PARTITION BY rule_name ORDER BY received_at DESC, read_id DESC))::INTEGER AS "position",
       count(*) OVER (PARTITION BY rule_name) AS n_offending, read_id, meter_id, read_at, usage_wh
FROM offenders
QUALIFY "position" <= 5
