WITH steps AS (
    SELECT pipeline_id, generate_subscripts(steps, 1) - 1 AS step_index, unnest(steps) AS step
    FROM fleet_configs
)
SELECT pipeline_id, step_index::INTEGER AS step_index, step.transformation.transformation_id AS transformation_id,
       coalesce(nullif(step.transformation.kwargs, ''), '{}') AS kwargs, step.target.target_type AS target_type,
       step.target.fully_qualified_name AS target_name, coalesce(step.target.comment, '') AS comment,
       coalesce(step.target.schema, '') <> '' AS has_schema, coalesce(len(step.sources), 0)::INTEGER AS n_sources,
       coalesce(len(step.target.expectations), 0)::INTEGER AS n_rules
FROM steps
