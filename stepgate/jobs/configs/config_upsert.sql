WITH winners AS (
    SELECT * FROM config_edits WHERE edit_kind IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY pipeline_id ORDER BY edited_at DESC, edit_id DESC) = 1
), edited AS (
    SELECT pipeline_id, pipeline_name, steps, edit_id FROM winners WHERE edit_kind = 'put'
    UNION ALL
    SELECT pipeline_id, pipeline_name, steps, NULL FROM fleet_configs ANTI JOIN winners USING (pipeline_id)
)
SELECT pipeline_id, pipeline_name, len(steps)::INTEGER AS n_steps,
       coalesce(list_sum([len(s.target.expectations) FOR s IN steps]), 0)::BIGINT AS n_rules, edit_id
FROM edited
