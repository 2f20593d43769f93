-- Offerings without a grade record.
SELECT offering_uuid, course_name, term_code FROM course_offerings ANTI JOIN grade_distributions USING (offering_uuid)
