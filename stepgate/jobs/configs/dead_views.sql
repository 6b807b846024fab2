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
), live(row_id, step_index) AS (
    SELECT row_id, step_index FROM steps
    WHERE step.target.target_type IN ('table', 'materialized_view')
       OR list_contains([r.expectation_type FOR r IN step.target.expectations], 'expect_or_fail')
    UNION
    SELECT row_id, producer FROM live JOIN inputs USING (row_id, step_index)
)
SELECT pipeline_id, step_index::INTEGER AS step_index, step.target.fully_qualified_name AS view_name,
       (SELECT count(DISTINCT i.step_index) FROM inputs i WHERE i.row_id = s.row_id AND i.producer = s.step_index)::INTEGER
           AS n_readers
FROM steps s ANTI JOIN live USING (row_id, step_index)
WHERE step.target.target_type = 'temporary_view'
