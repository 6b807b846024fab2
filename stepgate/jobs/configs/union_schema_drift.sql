WITH steps AS (
    SELECT pipeline_id, generate_subscripts(steps, 1) - 1 AS step_index, unnest(steps) AS step
    FROM fleet_configs
), sides AS (
    SELECT [lower(s.fully_qualified_name) FOR s IN step.sources IF s.alias = 'df1'] AS lefts,
           [lower(s.fully_qualified_name) FOR s IN step.sources IF s.alias = 'df2'] AS rights
    FROM steps WHERE step.transformation.transformation_id = 'dummy_transformation'
), listing AS (
    SELECT table_name, lower(column_name) AS column_name, upper(replace(data_type, ' ', '')) AS data_type FROM catalog_columns
), pairs AS (
    SELECT DISTINCT lefts[1] AS left_table, rights[1] AS right_table FROM sides
    WHERE len(lefts) = 1 AND len(rights) = 1
      AND lefts[1] IN (SELECT table_name FROM listing) AND rights[1] IN (SELECT table_name FROM listing)
)
SELECT left_table, right_table, column_name,
       CASE WHEN right_type IS NULL THEN 'left_only' WHEN left_type IS NULL THEN 'right_only' ELSE 'type_differs' END AS problem,
       left_type, right_type
FROM (SELECT pairs.*, column_name, data_type AS left_type FROM pairs JOIN listing ON table_name = left_table)
FULL JOIN (SELECT pairs.*, column_name, data_type AS right_type FROM pairs JOIN listing ON table_name = right_table)
USING (left_table, right_table, column_name)
WHERE left_type IS DISTINCT FROM right_type
