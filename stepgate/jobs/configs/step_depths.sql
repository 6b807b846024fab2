WITH RECURSIVE configs AS MATERIALIZED (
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
), chains(row_id, step_index, upstream, length) AS (
    SELECT row_id, step_index, producer, 1 FROM inputs WHERE producer IS NOT NULL
    UNION
    SELECT c.row_id, c.step_index, i.producer, c.length + 1
    FROM chains c JOIN inputs i ON i.row_id = c.row_id AND i.step_index = c.upstream WHERE i.producer IS NOT NULL
)
SELECT pipeline_id, step_index::INTEGER AS step_index, coalesce(max(length), 0) AS depth,
       count(DISTINCT upstream)::INTEGER AS n_upstream
FROM steps LEFT JOIN chains USING (row_id, step_index)
GROUP BY row_id, pipeline_id, step_index
