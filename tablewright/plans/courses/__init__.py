"""Jobs on `course_offerings`, `course_sections` and `grade_distributions` of a university."""
