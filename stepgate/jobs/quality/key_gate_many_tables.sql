WITH counts AS (
    SELECT 'orders' AS table_name, count(*) AS n FROM orders GROUP BY o_orderkey
    UNION ALL
    SELECT 'lineitem' AS table_name, count(*) AS n FROM lineitem GROUP BY l_orderkey, l_linenumber
    UNION ALL
    SELECT 'events' AS table_name, count(*) AS n FROM events GROUP BY event_id
    UNION ALL
    SELECT 'meter_reads' AS table_name, count(*) AS n FROM meter_reads GROUP BY meter_id, read_at
    UNION ALL
    SELECT 'meters' AS table_name, count(*) AS n FROM meters GROUP BY meter_id
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_keys, count(*) FILTER (n > 1) AS repeated_keys,
       coalesce(max(n), 0) AS max_count, repeated_keys = 0 AS passed
FROM (SELECT unnest(['orders', 'lineitem', 'events', 'meter_reads', 'meters']) AS table_name)
LEFT JOIN counts USING (table_name)
GROUP BY table_name
