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
), blocked AS (
    SELECT DISTINCT job FROM ancestors WHERE upstream IN (SELECT job FROM ancestors WHERE job = upstream)
), chains(job, length) AS (
    SELECT DISTINCT pipeline_id, 0 FROM fleet_configs WHERE pipeline_id IS NOT NULL
    UNION
    SELECT d.job, c.length + 1 FROM chains c JOIN depends d ON d.upstream = c.job
    WHERE d.job NOT IN (SELECT job FROM blocked)
)
SELECT job AS pipeline_id, (SELECT count(*) FROM depends d WHERE d.job = chains.job) AS n_upstream,
       if(job IN (SELECT job FROM blocked), NULL, max(length)) AS wave
FROM chains
GROUP BY job
