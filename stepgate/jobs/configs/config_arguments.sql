WITH steps AS (
    SELECT pipeline_id, generate_subscripts(steps, 1) - 1 AS step_index, unnest(steps) AS step
    FROM fleet_configs
), calls AS (
    SELECT pipeline_id, step_index, transformation_id, CASE WHEN json_valid(kwargs) THEN CASE WHEN json_type(kwargs) = 'OBJECT' THEN kwargs END END AS body
    FROM (SELECT *, unnest(step.transformation) FROM steps)
), members AS (
    SELECT *, body -> ('$."' || argument || '"') AS value FROM (SELECT *, unnest(json_keys(body)) AS argument FROM calls)
), typed AS (
    SELECT *, CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
                   WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   ELSE lower(json_type(value)) END AS kind
    FROM members
)
SELECT pipeline_id, step_index::INTEGER AS step_index, transformation_id, argument, kind AS json_type,
       CASE WHEN kind = 'string' THEN value ->> '$' END AS string_value,
       CASE WHEN kind = 'number' THEN value::DOUBLE END AS number_value,
       CASE WHEN kind = 'boolean' THEN value::BOOLEAN END AS boolean_value,
       CASE WHEN kind = 'array' THEN json_array_length(value)::INTEGER END AS n_elements
FROM typed
