-- The fields of the complete records, their types and how often they are missing.
WITH records AS MATERIALIZED (
    SELECT json_text FROM recipe_lines WHERE json_valid(json_text) AND regexp_matches(json_text, '^\s*[{]')
), fields AS (
    SELECT field.key AS field_name, nullif(field.type, 'NULL') AS kind FROM records, json_each(json_text) AS field
)
SELECT field_name,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'integer'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'number'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'ARRAY') THEN 'list'
            WHEN bool_and(kind = 'OBJECT') THEN 'object'
            ELSE 'text'
       END AS field_type,
       total - count(kind) AS missing,
       100 * missing / total AS missing_percent
FROM fields, (SELECT count(*) AS total FROM records)
GROUP BY field_name, total
