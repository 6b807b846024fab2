WITH steps AS (
    SELECT pipeline_id, unnest(steps) AS step FROM fleet_configs WHERE pipeline_id IS NOT NULL
), writes AS (
    SELECT DISTINCT pipeline_id, lower(step.target.fully_qualified_name) AS dataset
    FROM steps WHERE step.target.target_type IN ('table', 'materialized_view')
), reads AS (
    SELECT DISTINCT pipeline_id, lower(source.fully_qualified_name) AS dataset
    FROM (SELECT pipeline_id, unnest(step.sources) AS source FROM steps)
)
SELECT dataset, count(*) AS n_writers, min(pipeline_id) AS first_writer, max(pipeline_id) AS last_writer,
       (SELECT count(*) FROM reads WHERE reads.dataset = writes.dataset) AS n_readers
FROM writes WHERE dataset IS NOT NULL
GROUP BY dataset HAVING count(*) > 1
