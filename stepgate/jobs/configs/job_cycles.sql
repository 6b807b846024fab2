WITH RECURSIVE steps AS (
    SELECT pipeline_id, unnest(steps) AS step FROM fleet_configs WHERE pipeline_id IS NOT NULL
), writes AS (
    SELECT DISTINCT pipeline_id, lower(step.target.fully_qualified_name) AS dataset
    FROM steps WHERE step.target.target_type IN ('table', 'materialized_view')
), reads AS (
    SELECT DISTINCT pipeline_id, lower(source.fully_qualified_name) AS dataset
    FROM (SELECT pipeline_id, unnest(step.sources) AS source FROM steps)
), depends AS (
    SELECT DISTINCT r.pipeline_id AS job, w.pipeline_id AS upstream
    FROM reads r JOIN writes w USING (dataset) WHERE r.pipeline_id <> w.pipeline_id
), ancestors(job, upstream) AS (
    SELECT job, upstream FROM depends
    UNION
    SELECT a.job, d.upstream FROM ancestors a JOIN depends d ON d.job = a.upstream
)
SELECT a.job AS pipeline_id, min(a.upstream) AS cycle_id, count(*) AS cycle_size
FROM ancestors a JOIN ancestors b ON b.job = a.upstream AND b.upstream = a.job
GROUP BY a.job
