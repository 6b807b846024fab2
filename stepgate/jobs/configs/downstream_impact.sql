WITH RECURSIVE steps AS (
    SELECT pipeline_id, generate_subscripts(steps, 1) - 1 AS step_index, unnest(steps) AS step
    FROM fleet_configs
), edges AS (
    SELECT DISTINCT lower(source.fully_qualified_name) AS src, if(contains(src, '.'), '', 'in ' || pipeline_id) AS src_scope,
           lower(step.target.fully_qualified_name) AS dst, if(contains(dst, '.'), '', 'in ' || pipeline_id) AS dst_scope
    FROM (SELECT *, unnest(step.sources) AS source FROM steps WHERE pipeline_id IS NOT NULL)
    WHERE src IS NOT NULL AND dst IS NOT NULL
), reached(start, node, scope, hops) USING KEY (start, node, scope) AS (
    SELECT DISTINCT table_name, table_name, '', 0 FROM catalog_columns WHERE contains(table_name, '.')
    UNION ALL
    SELECT DISTINCT r.start, e.dst, e.dst_scope, r.hops + 1
    FROM reached r JOIN edges e ON e.src = r.node AND e.src_scope = r.scope
    ANTI JOIN recurring.reached seen ON seen.start = r.start AND seen.node = e.dst AND seen.scope = e.dst_scope
)
SELECT start AS source_table, node AS dataset, hops FROM reached WHERE scope = '' AND hops > 0
