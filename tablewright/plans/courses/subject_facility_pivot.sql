-- Sections per subject and facility, empty cells included.
WITH cells AS (
    SELECT subject.subject_name, room.facility_code, count(*) AS sections
    FROM (SELECT offering_uuid, unnest(subjects) AS subject FROM course_offerings)
    JOIN course_sections USING (offering_uuid)
    WHERE subject IS NOT NULL AND room.facility_code IN ('0140', '0545', '0469', '0031')
    GROUP BY ALL
)
SELECT subject_name, facility AS facility_code, max(sections) FILTER (cells.facility_code = facility) AS sections
FROM cells, (SELECT DISTINCT facility_code AS facility FROM cells)
GROUP BY subject_name, facility
