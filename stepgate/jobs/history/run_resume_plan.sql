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
), latest AS (
    SELECT pipeline_id, run_id FROM run_log
    WHERE pipeline_id IN (SELECT pipeline_id FROM fleet_configs GROUP BY pipeline_id HAVING count(*) = 1)
    QUALIFY row_number() OVER (PARTITION BY pipeline_id ORDER BY started_at DESC, run_id DESC) = 1
), to_run(pipeline_id, step_index, reason) AS (
    SELECT pipeline_id, step_index, 'unfinished'
    FROM steps JOIN latest USING (pipeline_id)
    ANTI JOIN (FROM run_log WHERE outcome = 'done') USING (pipeline_id, run_id, step_index)
    UNION
    SELECT s.pipeline_id, s.step_index, 'view_needed'
    FROM to_run JOIN inputs i USING (pipeline_id, step_index)
    JOIN steps s ON s.row_id = i.row_id AND s.step_index = i.producer
    WHERE s.step.target.target_type = 'temporary_view'
)
SELECT pipeline_id, step_index::INTEGER AS step_index, run_id,
       if(bool_or(reason = 'unfinished'), 'unfinished', 'view_needed') AS reason
FROM to_run JOIN latest USING (pipeline_id)
GROUP BY pipeline_id, step_index, run_id
