-- Dislikes and their square, where that fits 64 bits.
SELECT video_id, dislikes, TRY_CAST(dislikes::HUGEINT * dislikes AS BIGINT) AS squared
FROM (
    SELECT video_id, TRY_CAST(regexp_extract(dislikes, '^ *([+-]?[0-9]{1,18})([.][0-9]+)? *$', 1) AS BIGINT) AS dislikes
    FROM trending_videos
)
