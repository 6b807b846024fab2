WITH steps AS (
    SELECT pipeline_id, generate_subscripts(steps, 1) - 1 AS step_index, unnest(steps) AS step
    FROM fleet_configs
), built_ins(id, aliases, arguments) AS (
    VALUES ('donothing_transformation', ['df'], []::VARCHAR[]),
           ('dummy_transformation', ['df1', 'df2'], ['foo', 'bar']),
           ('with_primary_key_counts', ['df'], ['primary_key_column'])
), calls AS (
    SELECT pipeline_id, step_index::INTEGER AS step_index, step.transformation.transformation_id AS called, built_ins.*,
           [coalesce(s.alias, 'df') FOR s IN coalesce(step.sources, [])] AS given_aliases,
           coalesce(nullif(step.transformation.kwargs, ''), 'null') AS kwargs,
           CASE WHEN json_valid(kwargs) THEN CASE json_type(kwargs) WHEN 'OBJECT' THEN kwargs WHEN 'NULL' THEN '{}' END END AS body,
           json_keys(body) AS given, body -> '$.primary_key_column' AS key_value
    FROM steps LEFT JOIN built_ins ON id = step.transformation.transformation_id
)
SELECT pipeline_id, step_index, 'unknown_function' AS problem, called AS value FROM calls WHERE id IS NULL
UNION ALL
SELECT pipeline_id, step_index, 'missing_alias', unnest([a FOR a IN aliases IF NOT list_contains(given_aliases, a)]) FROM calls
UNION ALL
SELECT pipeline_id, step_index, 'missing_argument', unnest([a FOR a IN arguments IF NOT list_contains(given, a)]) FROM calls
UNION ALL
SELECT pipeline_id, step_index, 'extra_argument', unnest([a FOR a IN given IF NOT list_contains(arguments, a)]) FROM calls
UNION ALL
SELECT pipeline_id, step_index, 'bad_key', NULL FROM calls
WHERE id = 'with_primary_key_counts' AND list_contains(given, 'primary_key_column')
  AND NOT coalesce(list_bool_and([
      coalesce(json_type(k) = 'VARCHAR' AND lower(k ->> '$') <> 'count', false)
      FOR k IN if(json_type(key_value) = 'ARRAY', key_value -> '$[*]', [key_value])
  ]), false)
