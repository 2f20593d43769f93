-- The five offerings with the most fails.
SELECT row_number() OVER (ORDER BY fails DESC, offering_uuid)::INT AS place, offering_uuid, course_name, fails
FROM (SELECT offering_uuid, sum(f_count)::BIGINT AS fails FROM grade_distributions GROUP BY offering_uuid)
LEFT JOIN course_offerings USING (offering_uuid)
WHERE fails IS NOT NULL
QUALIFY place <= 5
