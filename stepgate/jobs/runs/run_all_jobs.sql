WITH strict AS (
    SELECT count(*) AS n, count(DISTINCT read_id) AS n_ids, count(DISTINCT meter_id) AS n_meters
    FROM meter_reads WHERE meter_id IS NOT NULL
), changes AS (
    SELECT count(*) AS n, count(*) FILTER (op IN ('upsert', 'delete')) AS known FROM meter_changes
)
SELECT 'reads_daily' AS pipeline_id, 'done' AS outcome, NULL::INTEGER AS failed_step, 3 AS stored_targets,
       (SELECT 2 * count(*) + count(*) FILTER (usage_wh >= 0) FROM manual_reads)
       + (SELECT count(*) FROM meter_reads WHERE usage_wh >= 0) AS stored_rows
UNION ALL
SELECT 'reads_strict', if(n > n_ids, 'failed', 'done'), if(n > n_ids, 1, NULL), if(n > n_ids, 1, 3),
       if(n > n_ids, n, n + n_ids + n_meters) FROM strict
UNION ALL
SELECT 'reads_rulebook', 'done', NULL, 1, count(*)
FROM meter_reads WHERE meter_id IS NOT NULL AND usage_wh >= 0 AND read_at IS NOT NULL
UNION ALL
SELECT 'meter_register', 'done', NULL, 2, count(DISTINCT (district, tariff)) + count(*)
FROM meters WHERE district IS NOT NULL
UNION ALL
SELECT 'change_intake', if(n > known, 'failed', 'done'), if(n > known, 0, NULL), if(n > known, 0, 1),
       if(n > known, 0, n) FROM changes
UNION ALL
SELECT 'placeholder', 'done', NULL, 0, 0
UNION ALL
SELECT unnest(['usage_gold', 'draft_a', 'draft_b', 'draft_c', 'draft_d']), 'rejected', NULL, 0, 0
