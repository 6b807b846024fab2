SELECT *, 'Owner''s café register' AS table_comment, (SELECT count(*) FROM meters) AS stored_rows
FROM (VALUES
    (0, 'meter_id', 'bigint', 'Key, never null'),
    (1, 'district', 'string', NULL),
    (2, 'max_wh', 'bigint', 'Limit (Wh)')
) AS declared(column_index, column_name, data_type, column_comment)
