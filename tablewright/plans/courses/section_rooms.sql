-- The room, term and course of every section that has a room.
SELECT section_uuid, room.room_uuid, room.facility_code, room.room_code, section_number, term_code, course_name
FROM course_sections LEFT JOIN course_offerings USING (offering_uuid)
WHERE room.room_uuid IS NOT NULL
