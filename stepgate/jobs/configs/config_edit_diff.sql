WITH puts AS (
    SELECT DISTINCT ON (edit_id) * FROM config_edits WHERE edit_kind = 'put'
), pairs AS (
    SELECT edit_id, pipeline_id, lag(edit_id) OVER (PARTITION BY pipeline_id ORDER BY edited_at, edit_id) AS before_id
    FROM puts QUALIFY before_id IS NOT NULL
), rules AS (
    SELECT edit_id AS version, step.target.fully_qualified_name AS target_name, rule.name AS rule_name,
           rule.expectation_type AS rule_type, rule.condition AS condition
    FROM (SELECT *, unnest(step.target.expectations) AS rule FROM (SELECT edit_id, unnest(steps) AS step FROM puts))
), earlier AS (
    SELECT edit_id, pipeline_id, rules.* EXCLUDE (version) FROM pairs JOIN rules ON version = before_id
), later AS (
    SELECT edit_id, pipeline_id, rules.* EXCLUDE (version) FROM pairs JOIN rules ON version = edit_id
)
SELECT edit_id, pipeline_id, change, target_name, rule_name, rule_type, condition
FROM (
    SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
)
