WITH placed AS (
    SELECT * FROM meters WHERE district IS NOT NULL
), rules AS (
    SELECT 0 AS step_index, 'placed' AS target_name, 'has district' AS rule_name, 'expect_or_drop' AS action,
           count(district) AS passed, count(*) AS n, count(district) AS rows_published
    FROM meters
    UNION ALL
    SELECT 1, 'lake.gold.meters_per_district', 'not alone', 'expect', count(*) FILTER (n > 1), count(*), count(*)
    FROM (SELECT count(*) AS n FROM placed GROUP BY district, tariff)
    UNION ALL
    SELECT 2, 'lake.checks.meter_keys', 'one row per key', 'expect_or_fail', count(*) FILTER (n <= 1), count(*), count(*)
    FROM (SELECT count(*) AS n FROM placed GROUP BY meter_id)
)
SELECT step_index, 0 AS rule_index, target_name, rule_name, action, passed, n - passed AS failed, rows_published
FROM rules
