"""Jobs for the `screenings` table: toddler autism screening questionnaires and their outcomes."""
