-- Days from publishing to first trending, and from there to last trending.
WITH dated AS (
    SELECT video_id,
           CASE WHEN regexp_full_match(trending_date, ' *[0-9]{2}[.][0-9]{2}[.][0-9]{2} *')
                THEN TRY_CAST(regexp_replace(trim(trending_date), '(..).(..).(..)', '20\3-\2-\1') AS DATE)
           END AS trending_day,
           CASE WHEN regexp_full_match(publish_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d[.]\d{3}Z')
                THEN TRY_CAST(rtrim(publish_time, 'Z') AS TIMESTAMP)
           END AS published_at
    FROM trending_videos
)
SELECT video_id, 1 AS gap_no, (min(trending_day) - min(published_at)::DATE)::INT AS gap_days FROM dated GROUP BY 1
UNION ALL
SELECT video_id, 2, (max(trending_day) - min(trending_day))::INT FROM dated GROUP BY video_id
