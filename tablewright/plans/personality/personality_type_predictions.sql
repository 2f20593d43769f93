-- The two types of every respondent, and the types that rules lead to from them.
WITH types AS (
    SELECT response_id,
           CASE WHEN list_has_any([ext1, ext5, ext7, ext9], ['4', '5']) THEN 'extrovert'
                WHEN list_has_any([ext1, ext5, ext7, ext9], ['1', '2']) THEN 'introvert'
                ELSE 'neutrovert'
           END AS vert,
           CASE WHEN est2 IN ('4', '5') THEN 'chill'
                WHEN est2 IN ('1', '2') THEN 'highstrung'
                ELSE 'neutral'
           END AS mood
    FROM survey_responses
), pairs AS (
    -- A pair in 30% of the baskets always passes a confidence of 10%, in both directions.
    SELECT vert AS a, mood AS b FROM types GROUP BY ALL HAVING count(*) * 10 >= (SELECT count(*) * 3 FROM types)
)
SELECT response_id, vert, mood,
       coalesce(string_agg(if(a = vert, b, a), ',' ORDER BY if(a = vert, b, a)), '') AS predicted
FROM types LEFT JOIN pairs ON (a = vert) <> (b = mood)
GROUP BY response_id, vert, mood
