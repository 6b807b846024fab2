WITH configs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, pipeline_id, steps FROM fleet_configs
), steps AS (
    SELECT row_id, pipeline_id, step_index, step, lower(step.target.fully_qualified_name) AS target_name
    FROM (SELECT *, generate_subscripts(steps, 1) - 1 AS step_index, unnest(steps) AS step FROM configs)
), sources AS (
    SELECT row_id, pipeline_id, step_index, target_name, source_index,
           lower(source.fully_qualified_name) AS source_name, coalesce(source.alias, 'df') AS alias
    FROM (SELECT *, generate_subscripts(step.sources, 1) - 1 AS source_index, unnest(step.sources) AS source FROM steps)
), inputs AS (
    SELECT s.*, max(p.step_index) AS producer
    FROM sources s
    LEFT JOIN steps p ON p.row_id = s.row_id AND p.target_name = s.source_name AND p.step_index < s.step_index
    GROUP BY ALL
)
SELECT pipeline_id, step_index::INTEGER AS step_index, source_index::INTEGER AS source_index, source_name, alias,
       target_name, producer::INTEGER AS producer_index,
       CASE WHEN producer IS NOT NULL THEN 'step'
            WHEN source_name IN (
                SELECT target_name FROM steps WHERE step.target.target_type IN ('table', 'materialized_view')
            ) THEN 'stored'
            WHEN source_name IN (SELECT table_name FROM catalog_columns) THEN 'external'
            ELSE 'missing' END AS origin
FROM inputs
