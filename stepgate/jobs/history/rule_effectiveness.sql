WITH configured AS (
    SELECT DISTINCT pipeline_id, step_index::INTEGER AS step_index, rule.name AS rule_name
    FROM (
        SELECT *, unnest(step.target.expectations) AS rule
        FROM (SELECT pipeline_id, generate_subscripts(steps, 1) - 1 AS step_index, unnest(steps) AS step FROM fleet_configs)
    )
    WHERE pipeline_id IS NOT NULL AND rule.name IS NOT NULL
), observed AS (
    SELECT run_id, pipeline_id, step_index, found.name AS rule_name, found.failed_rows AS failed_rows
    FROM (SELECT *, unnest(checks) AS found FROM run_log WHERE rows_seen > 0)
    WHERE found.failed_rows IS NOT NULL
)
SELECT pipeline_id, step_index, rule_name, count(DISTINCT run_id) AS n_runs,
       count(DISTINCT run_id) FILTER (failed_rows > 0) AS n_fired,
       CASE WHEN n_runs = 0 THEN 'never_checked' WHEN n_fired = 0 THEN 'never_fails'
            WHEN n_fired = n_runs THEN 'always_fails' ELSE 'discriminates' END AS verdict
FROM configured LEFT JOIN observed USING (pipeline_id, step_index, rule_name)
GROUP BY pipeline_id, step_index, rule_name
