WITH cells(table_name, column_name, cell) AS (
    SELECT 'meter_reads', * FROM (UNPIVOT (
        SELECT 'i' || COLUMNS('^(?:read_id|meter_id|usage_wh)$'),
               't' || COLUMNS('^(?:status|attrs)$')
        FROM meter_reads) ON COLUMNS(*))
    UNION ALL
    SELECT 'manual_reads', * FROM (UNPIVOT (
        SELECT 'i' || COLUMNS('^(?:read_id|usage_wh|meter_id)$'),
               't' || COLUMNS('^(?:reader_code|status|note)$')
        FROM manual_reads) ON COLUMNS(*))
    UNION ALL
    SELECT 'meters', * FROM (UNPIVOT (
        SELECT 'i' || COLUMNS('^(?:meter_id|max_wh)$'),
               't' || COLUMNS('^(?:district|tariff)$')
        FROM meters) ON COLUMNS(*))
    UNION ALL
    SELECT 'meter_changes', * FROM (UNPIVOT (
        SELECT 'i' || COLUMNS('^(?:change_id|meter_id|max_wh)$'),
               't' || COLUMNS('^(?:op|district|tariff)$')
        FROM meter_changes) ON COLUMNS(*))
    UNION ALL
    SELECT 'customer', * FROM (UNPIVOT (
        SELECT 'i' || COLUMNS('^(?:c_custkey|c_nationkey)$'),
               't' || COLUMNS('^(?:c_name|c_mktsegment)$')
        FROM customer) ON COLUMNS(*))
    UNION ALL
    SELECT 'orders', * FROM (UNPIVOT (
        SELECT 'i' || COLUMNS('^(?:o_orderkey|o_custkey)$'),
               't' || COLUMNS('^(?:o_orderstatus|o_orderpriority)$')
        FROM orders) ON COLUMNS(*))
    UNION ALL
    SELECT 'lineitem', * FROM (UNPIVOT (
        SELECT 'i' || COLUMNS('^(?:l_orderkey|l_partkey|l_suppkey|l_linenumber)$'),
               't' || COLUMNS('^(?:l_returnflag|l_linestatus)$')
        FROM lineitem) ON COLUMNS(*))
), counted AS (
    SELECT table_name, column_name, cell, count(*) OVER own AS n_values, max(count(*)) OVER own = 1 AS is_unique
    FROM cells GROUP BY table_name, column_name, cell
    WINDOW own AS (PARTITION BY table_name, column_name)
)
SELECT child.table_name AS child_table, child.column_name AS child_column,
       parent.table_name AS parent_table, parent.column_name AS parent_column,
       child.n_values, child.n_values - count(*) AS n_missing, parent.is_unique AS parent_unique
FROM counted child JOIN counted parent ON child.cell = parent.cell AND child.table_name != parent.table_name
GROUP BY 1, 2, 3, 4, 5, 7
HAVING 10 * count(*) >= 9 * child.n_values
