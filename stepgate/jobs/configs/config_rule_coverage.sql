WITH steps AS (
    SELECT pipeline_id, generate_subscripts(steps, 1) - 1 AS step_index, unnest(steps) AS step
    FROM fleet_configs
), stored AS (
    SELECT lower(step.target.fully_qualified_name) AS dataset,
           unnest(list_append(step.target.expectations, NULL)) AS rule
    FROM steps WHERE step.target.target_type IN ('table', 'materialized_view') AND dataset IS NOT NULL
), checked AS (
    SELECT lower(source.fully_qualified_name) AS dataset
    FROM (
        SELECT unnest(step.sources) AS source
        FROM (SELECT step, unnest(step.target.expectations) AS rule FROM steps)
        WHERE step.transformation.transformation_id = 'with_primary_key_counts'
          AND rule.expectation_type = 'expect_or_fail' AND replace(lower(rule.condition), ' ', '') = 'count<=1'
    )
)
SELECT dataset,
       count(DISTINCT rule.condition) FILTER (rule.expectation_type = 'expect') AS n_warn,
       count(DISTINCT rule.condition) FILTER (rule.expectation_type = 'expect_or_drop') AS n_drop,
       count(DISTINCT rule.condition) FILTER (rule.expectation_type = 'expect_or_fail') AS n_fail,
       (dataset IN (SELECT dataset FROM checked)) IS TRUE AS has_key_gate
FROM stored
GROUP BY dataset
