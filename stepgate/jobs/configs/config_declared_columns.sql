-- The pattern follows brackets two levels deep, which is as deep as the tables go. A schema is well
-- formed if the definitions found in it make up its whole text.
WITH steps AS (
    SELECT pipeline_id, generate_subscripts(steps, 1) - 1 AS step_index, unnest(steps) AS step
    FROM fleet_configs
), declared AS (
    SELECT pipeline_id, step_index::INTEGER AS step_index, step.target.schema || ',' AS text,
           regexp_extract_all(
               text,
               '(?i)(\s*(`[^`]+`|[\pL\pN_]+\s)\s*(\w+(?:\([^()]*\)|<(?:[^<>]|<[^<>]*>)*>)?)'
               || '(\s+NOT\s+NULL)?(?:\s+COMMENT\s*(''[^'']*''))?\s*,)',
               ['whole', 'name', 'type', 'not_null', 'comment']
           ) AS parts,
           array_to_string([part.whole FOR part IN parts], '') = text AS well_formed
    FROM steps
    WHERE step.target.target_type IN ('table', 'materialized_view') AND step.target.schema <> ''
)
SELECT pipeline_id, step_index, column_index::INTEGER AS column_index, trim(trim(part.name), '`') AS column_name,
       upper(regexp_replace(part.type, '\s', '', 'g')) AS data_type, coalesce(part.not_null, '') <> '' AS not_null,
       nullif(part.comment, '')[2:-2] AS column_comment
FROM (SELECT *, generate_subscripts(parts, 1) - 1 AS column_index, unnest(parts) AS part FROM declared WHERE well_formed)
UNION ALL
SELECT pipeline_id, step_index, NULL, NULL, NULL, NULL, NULL FROM declared WHERE well_formed IS NOT TRUE
