-- Trending entries with real types and derived columns. Times are UTC.
WITH typed AS (
    SELECT video_id,
           channel_title AS channel,
           CASE WHEN regexp_full_match(trending_date, ' *[0-9]{2}[.][0-9]{2}[.][0-9]{2} *')
                THEN TRY_CAST(regexp_replace(trim(trending_date), '(..).(..).(..)', '20\3-\2-\1') AS DATE)
           END AS trending_day,
           CASE WHEN regexp_full_match(publish_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d[.]\d{3}Z')
                THEN TRY_CAST(rtrim(publish_time, 'Z') AS TIMESTAMP)
           END AS published_at,
           TRY_CAST(regexp_extract(views, '^ *([+-]?[0-9]{1,18})([.][0-9]+)? *$', 1) AS BIGINT) AS views,
           TRY_CAST(regexp_extract(likes, '^ *([+-]?[0-9]{1,18})([.][0-9]+)? *$', 1) AS BIGINT) AS likes,
           TRY_CAST(regexp_extract(dislikes, '^ *([+-]?[0-9]{1,18})([.][0-9]+)? *$', 1) AS BIGINT) AS dislikes,
           -- DuckDB maps case one character at a time, which misses the dotted capital I and the final sigma.
           lower(regexp_replace(replace(trim(title, ' '), 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))
               AS title,
           tags
    FROM trending_videos
)
SELECT * EXCLUDE (tags),
       CASE WHEN likes > dislikes THEN 'Good' WHEN likes < dislikes THEN 'Bad' ELSE 'Undetermined' END AS favorability,
       concat_ws(' ', title, channel, tags) AS full_text,
       (trending_day - published_at::DATE) / 365 AS years_to_trend
FROM typed
