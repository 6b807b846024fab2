SELECT pipeline_id, step_index, count(*) AS n_runs, count(*) FILTER (outcome = 'failed') AS n_failed,
       count(*) FILTER (outcome IS NULL) AS n_killed, count(*) FILTER (outcome = 'done') / count(*) AS success_rate,
       max(finished_at) FILTER (outcome = 'done') AS last_done,
       avg(seconds) FILTER (outcome = 'done') AS mean_seconds, max(seconds) FILTER (outcome = 'done') AS max_seconds
FROM (
    SELECT DISTINCT ON (run_id, step_index) *, (epoch_us(finished_at) - epoch_us(started_at)) // 1000000 AS seconds
    FROM run_log
)
GROUP BY pipeline_id, step_index
