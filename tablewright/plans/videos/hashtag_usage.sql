-- Uses, videos and channels of every hashtag outside links.
SELECT lower(written) AS hashtag,
       count(*) AS uses,
       count(DISTINCT video_id) AS videos,
       count(DISTINCT channel_title) AS channels
FROM (
    SELECT video_id, channel_title, unnest(regexp_extract_all(regexp_replace(
        description, '(https?|ftp)://[\w-]+([.][\w-]+)+([\w.,@?^=%&:/~+#-]*[\w@?^=%&/~+#-])?', '', 'g'
    ), '#\w+')) AS written
    FROM trending_videos
)
GROUP BY hashtag
