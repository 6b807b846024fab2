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
), links AS (
    SELECT job AS a, upstream AS b FROM depends UNION SELECT upstream, job FROM depends
), labels(job, label) USING KEY (job) AS (
    SELECT DISTINCT pipeline_id, pipeline_id FROM fleet_configs WHERE pipeline_id IS NOT NULL
    UNION ALL
    SELECT links.b, min(labels.label)
    FROM labels JOIN links ON links.a = labels.job JOIN recurring.labels known ON known.job = links.b
    WHERE labels.label < known.label
    GROUP BY links.b
)
SELECT job AS pipeline_id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size FROM labels
