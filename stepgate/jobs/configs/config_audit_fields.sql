WITH steps AS (
    SELECT pipeline_id, generate_subscripts(steps, 1) - 1 AS step_index, unnest(steps) AS step
    FROM fleet_configs
), fields AS (
    SELECT pipeline_id, step_index::INTEGER AS step_index, step.target.target_type AS kind,
           step.target.fully_qualified_name AS name, string_split(name, '.') AS parts,
           step.transformation.kwargs AS kwargs, step.target.expectations AS expectations
    FROM steps
), rules AS (
    SELECT pipeline_id, step_index, unnest(expectations) AS rule FROM fields
)
SELECT pipeline_id, step_index, 'target_type' AS problem, kind AS value FROM fields
WHERE (kind IN ('table', 'materialized_view', 'temporary_view')) IS NOT TRUE
UNION ALL
SELECT pipeline_id, step_index, 'target_name', name FROM fields
WHERE kind IN ('table', 'materialized_view', 'temporary_view')
  AND (name IS NULL OR list_contains(parts, '') OR len(parts) <> if(kind = 'temporary_view', 1, 3))
UNION ALL
SELECT pipeline_id, step_index, 'rule_type', rule.expectation_type FROM rules
WHERE (rule.expectation_type IN ('expect', 'expect_or_drop', 'expect_or_fail')) IS NOT TRUE
UNION ALL
SELECT pipeline_id, step_index, 'condition', rule.condition FROM rules WHERE coalesce(trim(rule.condition, ' '), '') = ''
UNION ALL
SELECT pipeline_id, step_index, 'kwargs', kwargs FROM fields
WHERE kwargs <> '' AND CASE WHEN json_valid(kwargs) THEN json_type(kwargs) NOT IN ('OBJECT', 'NULL') ELSE true END
