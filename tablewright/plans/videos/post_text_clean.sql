-- Descriptions without links, with their first mention and their hashtags.
WITH posts AS (
    SELECT video_id, trending_date, trim(regexp_replace(
        description, '(https?|ftp)://[\w-]+([.][\w-]+)+([\w.,@?^=%&:/~+#-]*[\w@?^=%&/~+#-])?', '', 'g'
    ), ' ') AS cleaned
    FROM trending_videos
    WHERE description IS NOT NULL
)
SELECT *,
       regexp_extract(cleaned, '(?:^|\W)(@\w+)', 1) AS first_mention,
       coalesce(array_to_string(regexp_extract_all(cleaned, '#\w+'), ','), '') AS hashtags
FROM posts
