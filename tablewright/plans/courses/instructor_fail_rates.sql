-- Sections, courses, students and fails per instructor.
SELECT instructor_id,
       count(DISTINCT section_uuid) AS graded_sections,
       count(DISTINCT course_uuid) AS courses,
       sum(list_sum([0, a_count, b_count, c_count, d_count, f_count]))::BIGINT AS students,
       sum(coalesce(f_count, 0))::BIGINT AS fails,
       100 * fails / nullif(students, 0) AS fail_percent
FROM (
    SELECT DISTINCT section_uuid, offering_uuid, section_number, teacher.instructor_id
    FROM (SELECT *, unnest(instructors) AS teacher FROM course_sections)
)
JOIN grade_distributions USING (offering_uuid, section_number)
LEFT JOIN course_offerings USING (offering_uuid)
WHERE instructor_id IS NOT NULL
GROUP BY instructor_id
