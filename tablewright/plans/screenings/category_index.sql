-- The values of every text column, numbered by falling frequency.
SELECT column_name, category, count(*) AS row_count,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT AS category_index
FROM screenings
UNPIVOT (category FOR column_name IN (sex, ethnicity, jaundice, family_mem_with_asd, who_completed, asd_traits))
GROUP BY column_name, category
