WITH observations AS (
    SELECT *, unnest(checks) AS found
    FROM (SELECT DISTINCT ON (run_id, step_index) * FROM run_log WHERE rows_seen IS NOT NULL)
), weekly AS (
    SELECT pipeline_id, step_index, found.name AS rule_name, date_trunc('week', started_at)::DATE AS week,
           count(*) AS n_checks, sum(rows_seen)::BIGINT AS rows_seen, sum(found.failed_rows)::BIGINT AS failed_rows
    FROM observations WHERE found.failed_rows IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, w.failed_rows / nullif(w.rows_seen, 0) AS failure_rate, p.failed_rows / nullif(p.rows_seen, 0) AS previous_rate
FROM weekly w
LEFT JOIN weekly p ON p.pipeline_id = w.pipeline_id AND p.step_index = w.step_index
                  AND p.rule_name IS NOT DISTINCT FROM w.rule_name AND p.week = w.week - 7
