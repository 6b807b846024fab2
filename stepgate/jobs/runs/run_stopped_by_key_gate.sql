WITH totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_ids, count(*) FILTER (n > 1) AS repeated,
           count(DISTINCT meter_id) AS n_meters
    FROM (SELECT read_id, meter_id, count(*) AS n FROM meter_reads WHERE meter_id IS NOT NULL GROUP BY ALL)
)
SELECT 0 AS step_index, 'lake.silver.strict_reads' AS target_name, 'published' AS outcome,
       0::BIGINT AS violations, n_rows AS stored_rows FROM totals
UNION ALL
SELECT 1, 'lake.checks.strict_read_keys', if(repeated > 0, 'failed', 'published'), repeated,
       if(repeated > 0, NULL, n_ids) FROM totals
UNION ALL
SELECT 2, 'lake.gold.reads_per_meter', if(repeated > 0, 'skipped', 'published'), if(repeated > 0, NULL, 0),
       if(repeated > 0, NULL, n_meters) FROM totals
