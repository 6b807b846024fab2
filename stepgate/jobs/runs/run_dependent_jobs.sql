WITH reads AS (SELECT * FROM meter_reads WHERE usage_wh >= 0),
sizes AS (
    SELECT count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT meter_id FROM reads)) AS n_meters,
           CASE WHEN count(*) = (SELECT count(*) FROM (SELECT DISTINCT read_id FROM reads)) THEN count(*) END AS n_unique
    FROM reads
)
SELECT 'field' AS pipeline_id, 'done' AS outcome, (SELECT count(*) FROM manual_reads) AS rows_published, n AS final_rows
FROM sizes
UNION ALL SELECT 'remote', 'done', n, n FROM sizes
UNION ALL SELECT 'counts', 'done', n_meters, n_meters FROM sizes
UNION ALL SELECT 'check', IF(n_unique IS NULL, 'failed', 'done'), n_unique, n_unique FROM sizes
UNION ALL SELECT unnest(['billing', 'archive']), IF(n_unique IS NULL, 'blocked', 'done'), n_unique, n_unique FROM sizes
