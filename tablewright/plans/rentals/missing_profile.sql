-- Null and missing values of every column of the listings.
SELECT column_name,
       count(*) FILTER (cell IS NULL) AS null_count,
       100 * null_count / count(*) AS null_percent,
       count(*) FILTER (cell IS NULL OR column_name LIKE 'l%itude' AND cell LIKE '%nan') AS missing_count,
       100 * missing_count / count(*) AS missing_percent
FROM (SELECT COLUMNS(*)::VARCHAR FROM rental_listings) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
