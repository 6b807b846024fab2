SELECT pipeline_id, count(c.pipeline_id) AS n_matches,
       CASE WHEN n_matches = 0 THEN 'not_found' WHEN n_matches > 1 THEN 'ambiguous'
            WHEN count(steps) = 0 THEN 'no_steps' ELSE 'found' END AS outcome,
       if(n_matches = 1, max(len(steps)), NULL)::INTEGER AS n_steps
FROM (SELECT DISTINCT pipeline_id FROM config_edits) LEFT JOIN fleet_configs c USING (pipeline_id)
GROUP BY pipeline_id
