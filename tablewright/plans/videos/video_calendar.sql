-- Entries per trending day, with its calendar parts.
SELECT trending_day,
       year(trending_day)::INT AS year_no,
       month(trending_day)::INT AS month_no,
       day(trending_day)::INT AS day_of_month,
       dayofyear(trending_day)::INT AS day_of_year,
       (dayofweek(trending_day) + 1)::INT AS day_of_week,
       week(trending_day)::INT AS week_no,
       count(*) AS entries
FROM (
    SELECT CASE WHEN regexp_full_match(trending_date, ' *[0-9]{2}[.][0-9]{2}[.][0-9]{2} *')
                THEN TRY_CAST(regexp_replace(trim(trending_date), '(..).(..).(..)', '20\3-\2-\1') AS DATE)
           END AS trending_day
    FROM trending_videos
)
GROUP BY trending_day
