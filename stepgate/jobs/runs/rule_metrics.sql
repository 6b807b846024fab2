WITH totals AS (
    SELECT count(*) AS n,
           count(*) FILTER (meter_id IS NOT NULL AND usage_wh >= 0 AND read_at IS NOT NULL) AS stored_rows,
           [
               count(*) FILTER (read_id IS NOT NULL),
               count(*) FILTER (meter_id IS NOT NULL),
               count(*) FILTER (usage_wh >= 0),
               count(*) FILTER (read_at IS NOT NULL),
               count(*) FILTER (usage_wh IS NULL OR usage_wh <= 100000),
               count(*) FILTER (voltage BETWEEN 207 AND 253),
               count(*) FILTER (voltage IS NULL OR abs(voltage - 230) < 15),
               count(*) FILTER (status IN ('ok', 'estimated')),
               count(*) FILTER (lower(trim(status, ' ')) IN ('ok', 'estimated')),
               count(*) FILTER (CASE WHEN status = 'fault' THEN usage_wh IS NULL ELSE true END),
               count(*) FILTER (read_at <= received_at),
               count(*) FILTER (read_at >= received_at - INTERVAL 1 DAY),
               count(*) FILTER (year(read_at) = 2025),
               count(*) FILTER (regexp_matches(device.firmware, '^[0-9]+[.][0-9]+[.][0-9]+$')),
               count(*) FILTER (device.model LIKE 'KV-%'),
               count(*) FILTER (flags IS NULL OR len(flags) <= 2),
               count(*) FILTER (NOT coalesce(list_contains(flags, 'cover_open'), false)),
               count(*) FILTER (length(attrs) <= 200),
               count(*) FILTER (TRY_CAST(CASE WHEN json_valid(attrs) THEN attrs ->> '$.rssi' END AS INTEGER) > -100),
               count(*) FILTER (1 = 1)
           ] AS passed
    FROM meter_reads
), rules AS (
    SELECT generate_subscripts(steps[1].target.expectations, 1) AS number, unnest(steps[1].target.expectations) AS rule
    FROM job_configs WHERE pipeline_id = 'reads_rulebook'
)
SELECT (number - 1)::INTEGER AS rule_index, rule.name AS rule_name, rule.expectation_type AS action,
       totals.passed[number] AS passed, n - totals.passed[number] AS failed, stored_rows
FROM rules, totals
