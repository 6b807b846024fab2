WITH all_reads AS (
    SELECT * EXCLUDE (device), 'remote' AS foo_column FROM meter_reads
    UNION ALL BY NAME
    SELECT * EXCLUDE (device), 'field' AS bar_column FROM manual_reads
), totals AS (
    SELECT count(*) AS n, count(read_id) AS with_id, count(bar_column) AS field, count(meter_id) AS with_meter,
           count(*) FILTER (usage_wh >= 0) AS valid
    FROM all_reads
), field_keys AS (
    SELECT count(*) AS n, count(*) FILTER (n_rows <= 1) AS once
    FROM (SELECT count(*) AS n_rows FROM manual_reads GROUP BY read_id)
)
SELECT 0 AS step_index, 0 AS rule_index, 'all_reads' AS target_name, 'has id' AS rule_name,
       'expect_or_fail' AS action, with_id AS passed, n - with_id AS failed, n AS rows_published FROM totals
UNION ALL SELECT 1, 0, 'lake.silver.field_reads', 'has id', 'expect_or_fail', with_id, n - with_id, field FROM totals
UNION ALL SELECT 1, 1, 'lake.silver.field_reads', 'from the field', 'expect_or_drop', field, n - field, field FROM totals
UNION ALL SELECT 2, 0, 'lake.silver.valid_reads', 'usage not negative', 'expect_or_drop', valid, n - valid, valid FROM totals
UNION ALL SELECT 2, 1, 'lake.silver.valid_reads', 'has meter', 'expect', with_meter, n - with_meter, valid FROM totals
UNION ALL SELECT 3, 0, 'lake.checks.field_read_keys', 'one row per key', 'expect_or_fail', once, n - once, n FROM field_keys
