-- Locations and salary ranges split into their parts.
SELECT job_id, place[1] AS country, place[2] AS region, place[3] AS city, pay[1] AS salary_from, pay[2] AS salary_to
FROM (
    SELECT job_id,
           [nullif(trim(part, ' '), '') FOR part IN string_split(job_location, ',')] AS place,
           [
               TRY_CAST(regexp_extract(part, '^ *([+-]?[0-9]{1,18})([.][0-9]+)? *$', 1) AS BIGINT)
               FOR part IN string_split(salary_range, '-')
           ] AS pay
    FROM job_postings
)
