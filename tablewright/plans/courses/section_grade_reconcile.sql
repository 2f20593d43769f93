-- Sections matched with grade records, and the leftovers of both sides.
SELECT offering_uuid, section_number, section_uuid, f_count,
       CASE WHEN grades.offering_uuid IS NULL THEN 'section_only'
            WHEN section_uuid IS NULL THEN 'grade_only'
            ELSE 'matched'
       END AS status
FROM course_sections FULL JOIN grade_distributions AS grades USING (offering_uuid, section_number)
