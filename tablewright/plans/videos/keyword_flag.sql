-- Titles that hold the word 'epic'.
SELECT video_id,
       trim(lower(regexp_replace(title, '[^A-Za-z0-9[:space:]]', '', 'g')), ' ') AS cleaned,
       contains(' ' || cleaned || ' ', ' epic ') AS has_word
FROM trending_videos
