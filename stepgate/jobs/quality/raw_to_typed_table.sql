WITH messages AS (
    SELECT DISTINCT message_id,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM raw_messages
), typed AS (
    SELECT message_id, body,
           CASE WHEN json_type(body, '$.meter_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(body ->> '$.meter_id' AS BIGINT) END AS meter_id,
           CASE WHEN regexp_full_match(body ->> '$.read_at', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d')
                THEN TRY_CAST(body ->> '$.read_at' AS TIMESTAMP) END AS read_at,
           CASE WHEN json_type(body, '$.usage_wh') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(body ->> '$.usage_wh' AS BIGINT) END AS usage_wh,
           CASE WHEN json_type(body, '$.status') = 'VARCHAR' THEN body ->> '$.status' END AS status
    FROM messages
)
SELECT message_id,
       CASE WHEN body IS NULL THEN 'malformed'
            WHEN meter_id IS NULL OR read_at IS NULL OR usage_wh IS NULL THEN 'incomplete'
            ELSE 'ok' END AS verdict,
       meter_id, read_at, usage_wh, status
FROM typed
