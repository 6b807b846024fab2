WITH steps AS (
    SELECT pipeline_id, unnest(steps) AS step FROM fleet_configs WHERE pipeline_id IS NOT NULL
), writes AS (
    SELECT DISTINCT pipeline_id, lower(step.target.fully_qualified_name) AS dataset
    FROM steps WHERE step.target.target_type IN ('table', 'materialized_view')
), reads AS (
    SELECT DISTINCT pipeline_id, lower(source.fully_qualified_name) AS dataset
    FROM (SELECT pipeline_id, unnest(step.sources) AS source FROM steps)
), last_times AS (
    SELECT pipeline_id, max(finished_at) AS done FROM run_log WHERE outcome = 'done' GROUP BY pipeline_id
)
SELECT r.pipeline_id, w.pipeline_id AS upstream_id, own.done AS last_done, other.done AS upstream_done,
       count(*) AS n_datasets
FROM reads r JOIN writes w USING (dataset)
JOIN last_times own ON own.pipeline_id = r.pipeline_id
JOIN last_times other ON other.pipeline_id = w.pipeline_id
WHERE other.done > own.done
GROUP BY ALL
