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
SELECT pipeline_id, NULL::INTEGER AS step_index, 'no_id' AS problem, NULL::VARCHAR AS value
FROM configs WHERE pipeline_id IS NULL
UNION ALL
SELECT pipeline_id, NULL, 'repeated_id', NULL FROM configs
WHERE pipeline_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY pipeline_id) > 1
UNION ALL
SELECT pipeline_id, NULL, 'no_steps', NULL FROM configs WHERE steps IS NULL
UNION ALL
SELECT pipeline_id, step_index::INTEGER, 'repeated_target', target_name FROM steps
WHERE target_name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY row_id, target_name ORDER BY step_index) > 1
UNION ALL
SELECT pipeline_id, step_index::INTEGER, 'reads_ahead', source_name
FROM inputs i SEMI JOIN steps s ON s.row_id = i.row_id AND s.target_name = i.source_name
WHERE producer IS NULL GROUP BY row_id, pipeline_id, step_index, source_name
UNION ALL
SELECT pipeline_id, step_index::INTEGER, 'repeated_alias', alias FROM sources
GROUP BY row_id, pipeline_id, step_index, alias HAVING count(*) > 1
