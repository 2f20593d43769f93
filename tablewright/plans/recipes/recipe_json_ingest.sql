-- The declared fields of every non-blank line.
WITH lines AS (
    SELECT line_no, if(json_valid(json_text) AND regexp_matches(json_text, '^\s*[{]'), json_text, NULL) AS record
    FROM recipe_lines
    WHERE regexp_matches(json_text, '\S')
)
SELECT line_no,
       record IS NOT NULL AS parsed,
       record ->> 'Name' AS recipe_name,
       record ->> 'Author' AS author,
       record ->> 'Description' AS description,
       TRY_CAST(regexp_extract(record ->> 'Published', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS published,
       if(json_type(record, 'Ingredients') = 'ARRAY', json_array_length(record, 'Ingredients'), NULL)::INT
           AS ingredient_count,
       if(json_type(record, 'Method') = 'ARRAY', json_array_length(record, 'Method'), NULL)::INT AS step_count
FROM lines
