-- The 20 most viewed trending entries.
SELECT row_number() OVER (ORDER BY views DESC, video_id NULLS FIRST, trending_date NULLS FIRST)::INT AS place,
       *,
       format('{:,}', views) AS views_text
FROM (
    SELECT video_id, trending_date,
           TRY_CAST(regexp_extract(views, '^ *([+-]?[0-9]{1,18})([.][0-9]+)? *$', 1) AS BIGINT) AS views
    FROM trending_videos
)
WHERE views IS NOT NULL
QUALIFY place <= 20
