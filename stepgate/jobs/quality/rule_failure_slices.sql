WITH checked AS (
    SELECT received_at::DATE AS day, device.model, device.firmware, status,
           unnest(['usage', 'voltage']) AS rule_name,
           unnest([usage_wh >= 0, voltage BETWEEN 207 AND 253]) IS NOT TRUE AS is_bad
    FROM meter_reads
), slices AS (
    SELECT rule_name, day, model, firmware, status, 15 - grouping(day, model, firmware, status) AS fixed,
           count(*) AS n_rows, count(*) FILTER (is_bad) AS bad_rows
    FROM checked GROUP BY rule_name, CUBE (day, model, firmware, status)
), qualifying AS (
    SELECT * FROM slices
    QUALIFY fixed > 0 AND 2 * bad_rows >= n_rows AND 1000 * bad_rows >= max(bad_rows) OVER (PARTITION BY rule_name)
)
SELECT rule_name,
       concat_ws(',', if(fixed & 8 > 0, 'day', NULL), if(fixed & 4 > 0, 'model', NULL),
                 if(fixed & 2 > 0, 'firmware', NULL), if(fixed & 1 > 0, 'status', NULL)) AS dimensions,
       day, model, firmware, status, n_rows, bad_rows
FROM qualifying own
WHERE NOT EXISTS (
    FROM qualifying wider
    WHERE wider.rule_name = own.rule_name AND wider.fixed != own.fixed AND wider.fixed & own.fixed = wider.fixed
      AND (wider.fixed & 8 = 0 OR wider.day IS NOT DISTINCT FROM own.day)
      AND (wider.fixed & 4 = 0 OR wider.model IS NOT DISTINCT FROM own.model)
      AND (wider.fixed & 2 = 0 OR wider.firmware IS NOT DISTINCT FROM own.firmware)
      AND (wider.fixed & 1 = 0 OR wider.status IS NOT DISTINCT FROM own.status)
)
