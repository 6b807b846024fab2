WITH events AS (
    SELECT * FROM meter_changes WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY meter_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT * FROM events
    WINDOW in_order AS (PARTITION BY meter_id ORDER BY changed_at)
    QUALIFY op = 'delete'
         OR lag(op) OVER in_order IS DISTINCT FROM 'upsert'
         OR lag(district) OVER in_order IS DISTINCT FROM district
         OR lag(tariff) OVER in_order IS DISTINCT FROM tariff
         OR lag(max_wh) OVER in_order IS DISTINCT FROM max_wh
)
SELECT meter_id, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY meter_id ORDER BY changed_at) AS valid_to,
       district, tariff, max_wh
FROM turns
QUALIFY op = 'upsert'
