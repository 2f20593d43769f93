-- The teachers of every section of a known offering.
SELECT teacher.instructor_id, teacher.instructor_name, section_uuid, offering_uuid, course_name
FROM (SELECT section_uuid, offering_uuid, unnest(instructors) AS teacher FROM course_sections)
JOIN course_offerings USING (offering_uuid)
WHERE teacher IS NOT NULL
