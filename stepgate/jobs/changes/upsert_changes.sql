WITH winners AS (
    SELECT * FROM meter_changes WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT meter_id, district, tariff, max_wh, change_id FROM winners WHERE op = 'upsert'
UNION ALL
SELECT meter_id, district, tariff, max_wh, NULL FROM meters ANTI JOIN winners USING (meter_id)
